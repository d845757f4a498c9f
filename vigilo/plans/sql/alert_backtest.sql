-- Hourly replays of the web_hourly alert run from 2026-11-24 01:00 to 2026-12-01 00:00 UTC:
-- per run and firing metric, the newest alert row time and its greatest smoothed score.
WITH runs AS (
    SELECT unnest(generate_series(TIMESTAMPTZ '2026-11-24 01:00:00+00', TIMESTAMPTZ '2026-12-01 00:00:00+00', INTERVAL 1 HOUR)) AS run_ts
), pts AS (
    SELECT metric_timestamp, metric_batch_name, metric_name, metric_value FROM metrics
    WHERE metric_batch_name = 'web_hourly' AND metric_timestamp >= TIMESTAMPTZ '2026-11-17 01:00:00+00'
      AND metric_timestamp <= TIMESTAMPTZ '2026-12-01 00:00:00+00'
), averaged AS (
    SELECT p.metric_timestamp, p.metric_batch_name, p.metric_name, p.metric_value, avg(s.prob_anomaly) AS p
    FROM pts p JOIN metrics_scored s ON p.metric_name = s.metric_name AND p.metric_timestamp = s.metric_timestamp
    GROUP BY ALL
), per_run AS (
    SELECT r.run_ts, a.* FROM runs r JOIN averaged a
      ON a.metric_timestamp <= r.run_ts AND a.metric_timestamp >= r.run_ts - INTERVAL 7 DAY
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_ts, metric_name ORDER BY metric_timestamp DESC) AS rk FROM per_run
), smoothed AS (
    SELECT *, avg(p) OVER (PARTITION BY run_ts, metric_name ORDER BY rk RANGE BETWEEN CURRENT ROW AND 3 FOLLOWING) AS smooth
    FROM ranked
), flagged AS (
    SELECT *, CASE WHEN NOT (CAST(smooth AS VARCHAR) IN ('nan', '-nan')) AND smooth >= 0.8 THEN 1 ELSE 0 END AS status FROM smoothed WHERE rk <= 72
), gates AS (
    SELECT run_ts, metric_name, max(CASE WHEN rk <= 1 THEN status ELSE 0 END) AS has_alert, count(*) AS n_obs,
           max(metric_timestamp) AS newest
    FROM flagged GROUP BY run_ts, metric_name
), firing AS (
    SELECT f.* FROM flagged f JOIN gates g ON f.run_ts = g.run_ts AND f.metric_name = g.metric_name
    WHERE g.has_alert = 1 AND g.n_obs >= 14 AND date_sub('hour', g.newest, g.run_ts) <= 24
      AND NOT (CAST(f.metric_value AS VARCHAR) IN ('nan', '-nan'))
), newest AS (
    SELECT run_ts, metric_name, max(metric_timestamp) AS newest_ts FROM firing GROUP BY ALL
)
SELECT n.run_ts, n.metric_name, n.newest_ts, max(f.smooth) AS smooth
FROM newest n JOIN firing f ON f.run_ts = n.run_ts AND f.metric_name = n.metric_name AND f.metric_timestamp = n.newest_ts
GROUP BY n.run_ts, n.metric_name, n.newest_ts
