-- web_hourly metrics with scoring features (3 lags, newest rank, 7 days, 48 hours) and no saved model.
WITH pts AS (
    SELECT metric_timestamp, metric_name, metric_value FROM metrics
    WHERE metric_batch_name = 'web_hourly' AND metric_timestamp >= TIMESTAMPTZ '2026-11-24 00:00:00+00' AND metric_name IS NOT NULL
), l AS (
    SELECT *, rank() OVER (PARTITION BY metric_name ORDER BY metric_timestamp DESC) AS rk,
           max(metric_timestamp) OVER (PARTITION BY metric_name) AS newest,
           lag(metric_value, 4) OVER (PARTITION BY metric_name ORDER BY metric_timestamp, metric_value) AS l4
    FROM pts
), f AS (
    SELECT * FROM l WHERE l4 IS NOT NULL AND rk <= 1 AND date_sub('hour', newest, TIMESTAMPTZ '2026-12-01 00:00:00+00') <= 48
)
SELECT metric_name, max(metric_timestamp) AS newest_ts FROM f
WHERE metric_name NOT IN (SELECT metric_name FROM model_registry)
GROUP BY metric_name
