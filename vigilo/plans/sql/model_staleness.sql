-- Age of each current model and the points that arrived after it was trained.
WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY metric_batch_name, metric_name ORDER BY trained_at DESC, model_id DESC) AS rn
                   FROM model_registry) WHERE rn = 1
)
SELECT l.metric_batch_name, l.metric_name, l.trained_at, date_sub('hour', l.trained_at, TIMESTAMPTZ '2026-12-01 00:00:00+00') AS model_age_hours,
       count(m.metric_timestamp) FILTER (WHERE m.metric_timestamp > l.trained_at) AS points_since,
       max(m.metric_timestamp) AS newest_ts
FROM latest l LEFT JOIN metrics m ON m.metric_batch_name = l.metric_batch_name AND m.metric_name = l.metric_name
GROUP BY l.metric_batch_name, l.metric_name, l.trained_at
