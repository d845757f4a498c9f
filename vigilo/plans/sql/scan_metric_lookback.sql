-- web_hourly points of the last 7 days, no upper bound.
SELECT metric_timestamp, metric_batch_name, metric_name, metric_value FROM metrics
WHERE metric_batch_name = 'web_hourly' AND metric_timestamp >= TIMESTAMPTZ '2026-11-24 00:00:00+00'
