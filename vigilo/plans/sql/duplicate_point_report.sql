-- Points stored more than once and whether their values conflict.
SELECT metric_batch_name, metric_name, metric_timestamp, count(*) AS n_rows, count(DISTINCT metric_value) AS n_values,
       min(metric_value) FILTER (WHERE NOT (CAST(metric_value AS VARCHAR) IN ('nan', '-nan'))) AS min_value,
       max(metric_value) FILTER (WHERE NOT (CAST(metric_value AS VARCHAR) IN ('nan', '-nan'))) AS max_value,
       count(DISTINCT metric_value) > 1 AS conflicting
FROM metrics WHERE metric_name IS NOT NULL GROUP BY ALL HAVING count(*) > 1
