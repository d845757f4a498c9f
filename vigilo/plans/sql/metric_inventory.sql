-- Point count, distinct timestamps and time span of every metric.
SELECT metric_batch_name, metric_name, count(*) AS n_rows, count(DISTINCT metric_timestamp) AS n_timestamps,
       min(metric_timestamp) AS first_ts, max(metric_timestamp) AS last_ts
FROM metrics WHERE metric_name IS NOT NULL GROUP BY ALL
