-- Alert rows of every batch in the metrics, each with its own effective alert parameters
-- (batch_config values, else the defaults).
WITH batches AS (SELECT DISTINCT metric_batch_name FROM metrics
), params AS (
    SELECT b.metric_batch_name,
           coalesce(c.alert_smooth_n, 3) AS smooth_n, coalesce(c.alert_status_threshold, 0.9) AS threshold,
           coalesce(c.alert_max_n, 72) AS max_n, coalesce(c.alert_max_n_days_ago, 7) AS days,
           coalesce(c.alert_window_last_n, 1) AS last_n, coalesce(c.alert_metric_last_updated_hours_ago_max, 48) AS max_age,
           coalesce(c.alert_metric_name_n_observations_min, 14) AS min_obs, coalesce(c.debug_alert_always, false) AS debug
    FROM batches b LEFT JOIN batch_config c ON b.metric_batch_name = c.metric_batch_name
), pts AS (
    SELECT m.metric_timestamp, m.metric_batch_name, m.metric_name, m.metric_value FROM metrics m JOIN params p
      ON m.metric_batch_name = p.metric_batch_name
    WHERE m.metric_timestamp >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - p.days * INTERVAL 1 DAY
), averaged AS (
    SELECT p.metric_timestamp, p.metric_batch_name, p.metric_name, p.metric_value, avg(s.prob_anomaly) AS p
    FROM pts p JOIN metrics_scored s ON p.metric_name = s.metric_name AND p.metric_timestamp = s.metric_timestamp
    GROUP BY ALL
), ranked AS (
    SELECT a.*, q.smooth_n, q.threshold, q.max_n, q.last_n, q.max_age, q.min_obs, q.debug,
           rank() OVER (PARTITION BY a.metric_batch_name, a.metric_name ORDER BY a.metric_timestamp DESC) AS rk
    FROM averaged a JOIN params q ON a.metric_batch_name = q.metric_batch_name
), near AS (SELECT * FROM ranked WHERE rk <= max_n + smooth_n
), smoothed AS (
    SELECT r.metric_timestamp, r.metric_batch_name, r.metric_name, r.metric_value, r.rk, r.threshold, r.max_n,
           r.last_n, r.max_age, r.min_obs, r.debug, avg(o.p) AS smooth
    FROM near r JOIN near o ON r.metric_batch_name = o.metric_batch_name AND r.metric_name = o.metric_name
     AND o.rk BETWEEN r.rk AND r.rk + r.smooth_n
    WHERE r.rk <= r.max_n
    GROUP BY ALL
), flagged AS (
    SELECT *, CASE WHEN debug THEN 1 WHEN NOT (CAST(smooth AS VARCHAR) IN ('nan', '-nan')) AND smooth >= threshold THEN 1 ELSE 0 END AS status
    FROM smoothed
), gates AS (
    SELECT metric_batch_name, metric_name, max(CASE WHEN rk <= last_n THEN status ELSE 0 END) AS has_alert,
           count(*) AS n_obs, max(metric_timestamp) AS newest, any_value(max_age) AS max_age, any_value(min_obs) AS min_obs
    FROM flagged GROUP BY metric_batch_name, metric_name
)
SELECT f.metric_timestamp, f.metric_batch_name, f.metric_name, f.metric_value, f.smooth AS prob_anomaly_smooth,
       f.status AS alert_status
FROM flagged f JOIN gates g ON f.metric_batch_name = g.metric_batch_name AND f.metric_name = g.metric_name
WHERE g.has_alert = 1 AND g.n_obs >= g.min_obs AND date_sub('hour', g.newest, TIMESTAMPTZ '2026-12-01 00:00:00+00') <= g.max_age
  AND NOT (CAST(f.metric_value AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(f.smooth AS VARCHAR) IN ('nan', '-nan'))
