-- Chart data per alert row: position in time order (ties by value), value, score, flag, threshold.
WITH pts AS (
    SELECT metric_timestamp, metric_batch_name, metric_name, metric_value FROM metrics
    WHERE metric_batch_name = 'web_hourly' AND metric_timestamp >= TIMESTAMPTZ '2026-11-24 00:00:00+00'
), joined AS (
    SELECT p.*, s.prob_anomaly FROM pts p JOIN metrics_scored s
      ON p.metric_name = s.metric_name AND p.metric_timestamp = s.metric_timestamp
), averaged AS (
    SELECT metric_timestamp, metric_batch_name, metric_name, metric_value,
           avg(prob_anomaly) AS p, count(*) AS n_pairs
    FROM joined GROUP BY metric_timestamp, metric_batch_name, metric_name, metric_value
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY metric_name ORDER BY metric_timestamp DESC) AS rk FROM averaged
), smoothed AS (
    SELECT *, avg(p) OVER (PARTITION BY metric_name ORDER BY rk RANGE BETWEEN CURRENT ROW AND 3 FOLLOWING) AS smooth
    FROM ranked
), flagged AS (
    SELECT *, CASE WHEN NOT (CAST(smooth AS VARCHAR) IN ('nan', '-nan')) AND smooth >= 0.8 THEN 1 ELSE 0 END AS status
    FROM smoothed WHERE rk <= 72
), gates AS (
    SELECT metric_name, max(CASE WHEN rk <= 1 THEN status ELSE 0 END) AS has_alert, count(*) AS n_obs,
           max(metric_timestamp) AS newest, max(status) AS any_alert
    FROM flagged GROUP BY metric_name
), firing AS (
    SELECT f.* FROM flagged f JOIN gates g ON f.metric_name = g.metric_name
    WHERE g.has_alert = 1 AND g.n_obs >= 14 AND date_sub('hour', g.newest, TIMESTAMPTZ '2026-12-01 00:00:00+00') <= 24
      AND NOT (CAST(f.metric_value AS VARCHAR) IN ('nan', '-nan'))
)
SELECT metric_name, metric_timestamp, metric_value, row_number() OVER (PARTITION BY metric_name ORDER BY metric_timestamp, metric_value) AS x, smooth AS prob_anomaly_smooth, status AS alert_status, 0.8::DOUBLE AS threshold FROM firing
