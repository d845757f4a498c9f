-- Daily signups over churn, on days with both.
WITH c AS (
    SELECT date_trunc('day', event_ts) + INTERVAL 1 DAY AS t, event_name, count(DISTINCT event_id) AS n
    FROM app_events WHERE event_name IN ('signup', 'churn') GROUP BY ALL
)
SELECT s.t AS metric_timestamp, 'app_daily' AS metric_batch_name, 'signup_churn_ratio_last24h' AS metric_name,
       s.n / c.n AS metric_value
FROM c s JOIN c ON s.t = c.t AND s.event_name = 'signup' AND c.event_name = 'churn'
