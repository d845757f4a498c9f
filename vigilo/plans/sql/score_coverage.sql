-- Per web_hourly metric: distinct recent timestamps, those with a score, and matching score rows.
WITH pts AS (
    SELECT DISTINCT metric_name, metric_timestamp FROM metrics
    WHERE metric_batch_name = 'web_hourly' AND metric_timestamp >= TIMESTAMPTZ '2026-11-24 00:00:00+00' AND metric_name IS NOT NULL
), sc AS (
    SELECT metric_name, metric_timestamp, count(*) AS n FROM metrics_scored GROUP BY ALL
)
SELECT p.metric_name, count(*) AS n_points, count(s.n) AS n_scored, coalesce(sum(s.n), 0)::BIGINT AS n_score_rows,
       count(s.n) / count(*) AS coverage
FROM pts p LEFT JOIN sc s ON p.metric_name = s.metric_name AND p.metric_timestamp = s.metric_timestamp
GROUP BY p.metric_name
