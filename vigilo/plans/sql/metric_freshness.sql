-- Newest point, age in whole hours and freshness of every metric.
SELECT metric_batch_name, metric_name, max(metric_timestamp) AS newest_ts,
       date_sub('hour', max(metric_timestamp), TIMESTAMPTZ '2026-12-01 00:00:00+00') AS hours_since_update, count(*) AS n_points,
       date_sub('hour', max(metric_timestamp), TIMESTAMPTZ '2026-12-01 00:00:00+00') <= 24 AS is_fresh
FROM metrics WHERE metric_name IS NOT NULL GROUP BY ALL
