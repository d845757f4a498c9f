-- The 20 metrics of all batches with the highest smoothed score at their newest scored point.
WITH pts AS (
    SELECT metric_timestamp, metric_batch_name, metric_name, metric_value FROM metrics
    WHERE metric_timestamp >= TIMESTAMPTZ '2026-11-24 00:00:00+00'
), joined AS (
    SELECT p.*, s.prob_anomaly FROM pts p JOIN metrics_scored s
      ON p.metric_name = s.metric_name AND p.metric_timestamp = s.metric_timestamp
), averaged AS (
    SELECT metric_timestamp, metric_batch_name, metric_name, metric_value, avg(prob_anomaly) AS p
    FROM joined GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY metric_batch_name, metric_name ORDER BY metric_timestamp DESC) AS rk FROM averaged
), smoothed AS (
    SELECT *, avg(p) OVER (PARTITION BY metric_batch_name, metric_name ORDER BY rk
                           RANGE BETWEEN CURRENT ROW AND 3 FOLLOWING) AS smooth
    FROM ranked
), per AS (
    SELECT metric_batch_name, metric_name, max(smooth) AS score, max(metric_timestamp) AS newest_ts
    FROM smoothed WHERE rk = 1 GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY score DESC, metric_batch_name, metric_name) AS position,
       metric_batch_name, metric_name, newest_ts, score
FROM per ORDER BY position LIMIT 20
