-- Lag differences of infra_5m points of the last 14 days, rows in time order, ties by value.
WITH pts AS (
    SELECT metric_timestamp, metric_name, metric_value FROM metrics
    WHERE metric_batch_name = 'infra_5m' AND metric_timestamp >= TIMESTAMPTZ '2026-11-17 00:00:00+00'
), l AS (
    SELECT *, lag(metric_value, 1) OVER w AS l1, lag(metric_value, 2) OVER w AS l2, lag(metric_value, 3) OVER w AS l3
    FROM pts WINDOW w AS (PARTITION BY metric_name ORDER BY metric_timestamp, metric_value)
)
SELECT metric_timestamp, metric_name, metric_value, metric_value - l1 AS x_metric_value_lag0_diff,
       l1 - l2 AS x_metric_value_lag1_diff, l2 - l3 AS x_metric_value_lag2_diff
FROM l
