-- Batches that never alert, configured batches without metrics and batches without configuration.
SELECT metric_batch_name, 'never_alerts' AS warning FROM batch_config
WHERE coalesce(alert_max_n, 72) < coalesce(alert_metric_name_n_observations_min, 14)
UNION ALL
SELECT metric_batch_name, 'no_metrics' FROM batch_config
WHERE metric_batch_name NOT IN (SELECT DISTINCT metric_batch_name FROM metrics)
UNION ALL
SELECT DISTINCT metric_batch_name, 'no_config' FROM metrics
WHERE metric_batch_name NOT IN (SELECT metric_batch_name FROM batch_config)
