-- The newest three ranks of every metric, ties kept.
SELECT * FROM (
    SELECT metric_timestamp, metric_batch_name, metric_name, metric_value,
           rank() OVER (PARTITION BY metric_batch_name, metric_name ORDER BY metric_timestamp DESC) AS metric_recency_rank
    FROM metrics WHERE metric_name IS NOT NULL) WHERE metric_recency_rank <= 3
