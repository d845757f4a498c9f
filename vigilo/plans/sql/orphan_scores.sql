-- Score rows with no metric point of the same name and time in any batch.
SELECT s.metric_timestamp, s.metric_name, s.prob_normal, s.prob_anomaly
FROM metrics_scored s
WHERE NOT EXISTS (SELECT 1 FROM metrics m WHERE m.metric_name = s.metric_name AND m.metric_timestamp = s.metric_timestamp)
