-- Distinct metric points.
SELECT DISTINCT metric_timestamp, metric_batch_name, metric_name, metric_value FROM metrics
