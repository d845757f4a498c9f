-- One fixed-width text chart per firing web_hourly metric: title and bar lines, newest first.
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
), r AS (
    SELECT *, round_even(metric_value * 100, 0) / 100 AS v,
           1 - row_number() OVER (PARTITION BY metric_name ORDER BY metric_timestamp DESC, metric_value DESC) AS off
    FROM firing
), t AS (
    SELECT *, max(v) OVER (PARTITION BY metric_name) AS m,
           CASE WHEN metric_value = 'inf'::DOUBLE THEN 'inf' WHEN metric_value = '-inf'::DOUBLE THEN '-inf'
                WHEN v < 1 THEN format('{:,.2f}', v) ELSE format('{:,.0f}', v) END AS value_text
    FROM r
), u AS (
    SELECT *, max(length(value_text)) OVER (PARTITION BY metric_name) AS vw,
           't=' || off AS prefix,
           CASE WHEN v > 0 AND m > 0 AND CAST(m AS VARCHAR) <> 'inf' THEN CAST(floor(v * 50 / m) AS BIGINT) ELSE 0 END AS marks
    FROM t
), lines AS (
    SELECT metric_name, metric_timestamp, off,
           rpad(prefix, CAST(greatest(6, length(prefix)) AS INTEGER), ' ') || rpad(repeat('~', CAST(marks AS INTEGER)), 50, ' ') || '  '
           || lpad(value_text, CAST(vw AS INTEGER), ' ') || '  '
           || (CASE WHEN status = 1 THEN '* ' ELSE '  ' END)
           || CAST(trunc(round_even(smooth * 100, 0) / 100 * 100) AS BIGINT) || '% '
           || strftime(metric_timestamp, '%Y-%m-%d %H:%M:%S') AS line
    FROM u
)
SELECT metric_name,
       metric_name || ' (' || strftime(min(metric_timestamp), '%Y-%m-%d %H:%M:%S') || ' to '
       || strftime(max(metric_timestamp), '%Y-%m-%d %H:%M:%S') || ')' AS title,
       list(line ORDER BY off DESC) AS lines
FROM lines GROUP BY metric_name
