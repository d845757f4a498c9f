-- Finite values per metric and hour, repeats counted once, stamped with the hour's end.
SELECT metric_batch_name, metric_name, date_trunc('hour', metric_timestamp) + INTERVAL 1 HOUR AS metric_timestamp,
       count(*) AS n_points, min(metric_value) AS min_value, avg(metric_value) AS mean_value, max(metric_value) AS max_value
FROM (SELECT DISTINCT metric_batch_name, metric_name, metric_timestamp, metric_value FROM metrics
      WHERE metric_name IS NOT NULL AND CAST(metric_value AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf'))
GROUP BY metric_batch_name, metric_name, date_trunc('hour', metric_timestamp)
