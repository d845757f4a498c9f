-- Firing metrics and flagged rows of web_hourly at thresholds 0.5 .. 1.0.
WITH pts AS (
    SELECT metric_timestamp, metric_batch_name, metric_name, metric_value FROM metrics
    WHERE metric_batch_name = 'web_hourly' AND metric_timestamp >= TIMESTAMPTZ '2026-11-24 00:00:00+00'
), joined AS (
    SELECT p.*, s.prob_anomaly FROM pts p JOIN metrics_scored s
      ON p.metric_name = s.metric_name AND p.metric_timestamp = s.metric_timestamp
), averaged AS (
    SELECT metric_timestamp, metric_batch_name, metric_name, metric_value, avg(prob_anomaly) AS p
    FROM joined GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY metric_name ORDER BY metric_timestamp DESC) AS rk FROM averaged
), smoothed AS (
    SELECT *, avg(p) OVER (PARTITION BY metric_name ORDER BY rk RANGE BETWEEN CURRENT ROW AND 3 FOLLOWING) AS smooth
    FROM ranked
), thr AS (SELECT unnest([0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS threshold
), flagged AS (
    SELECT s.*, t.threshold, CASE WHEN NOT (CAST(smooth AS VARCHAR) IN ('nan', '-nan')) AND smooth >= t.threshold THEN 1 ELSE 0 END AS status
    FROM smoothed s, thr t WHERE rk <= 72
), gates AS (
    SELECT threshold, metric_name, max(CASE WHEN rk <= 1 THEN status ELSE 0 END) AS has_alert, count(*) AS n_obs,
           max(metric_timestamp) AS newest
    FROM flagged GROUP BY threshold, metric_name
), firing AS (
    SELECT f.* FROM flagged f JOIN gates g ON f.metric_name = g.metric_name AND f.threshold = g.threshold
    WHERE g.has_alert = 1 AND g.n_obs >= 14 AND date_sub('hour', g.newest, TIMESTAMPTZ '2026-12-01 00:00:00+00') <= 24
      AND NOT (CAST(f.metric_value AS VARCHAR) IN ('nan', '-nan'))
), agg AS (
    SELECT threshold, count(DISTINCT metric_name) AS n_firing, sum(status) AS n_flagged FROM firing GROUP BY threshold
)
SELECT t.threshold::DOUBLE AS threshold, coalesce(a.n_firing, 0)::BIGINT AS n_firing, coalesce(a.n_flagged, 0)::BIGINT AS n_flagged
FROM thr t LEFT JOIN agg a ON t.threshold = a.threshold
