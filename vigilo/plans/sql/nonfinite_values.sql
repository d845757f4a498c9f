-- Metrics with NaN or infinite values.
SELECT metric_batch_name, metric_name,
       count(*) FILTER (WHERE (CAST(metric_value AS VARCHAR) IN ('nan', '-nan'))) AS n_nan,
       count(*) FILTER (WHERE CAST(metric_value AS VARCHAR) = 'inf') AS n_pos_inf,
       count(*) FILTER (WHERE CAST(metric_value AS VARCHAR) = '-inf') AS n_neg_inf,
       min(metric_timestamp) AS first_bad_ts
FROM metrics
WHERE metric_name IS NOT NULL AND ((CAST(metric_value AS VARCHAR) IN ('nan', '-nan')) OR CAST(abs(metric_value) AS VARCHAR) = 'inf')
GROUP BY ALL
