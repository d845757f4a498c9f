-- The past week of each metric whose newest value is above or below all earlier ones.
WITH recent AS (
  SELECT DISTINCT metric_timestamp, metric_batch_name, metric_name, metric_value FROM metrics
  WHERE metric_name IS NOT NULL AND CAST(metric_value AS VARCHAR) NOT IN ('nan', '-nan')
    AND metric_timestamp >= TIMESTAMP '2026-11-24' AND metric_timestamp <= TIMESTAMP '2026-12-01'),
marked AS (
  SELECT *, rank() OVER (PARTITION BY metric_batch_name, metric_name ORDER BY metric_timestamp DESC) = 1
            AND (metric_value > max(metric_value) OVER earlier OR metric_value < min(metric_value) OVER earlier) AS outside
  FROM recent
  WINDOW earlier AS (PARTITION BY metric_batch_name, metric_name ORDER BY metric_timestamp
                     RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
SELECT metric_timestamp, metric_batch_name, metric_name, metric_value,
       CASE WHEN outside THEN 1.0 ELSE 0.0 END::DOUBLE AS prob_anomaly_smooth, CASE WHEN outside THEN 1 ELSE 0 END AS alert_status
FROM marked
QUALIFY bool_or(coalesce(outside, false)) OVER (PARTITION BY metric_batch_name, metric_name)
