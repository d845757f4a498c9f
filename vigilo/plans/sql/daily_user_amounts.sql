-- Daily money series per user: exact sum of distinct purchase and refund amounts, stamped at day end.
WITH ev AS (SELECT user_id, event_ts, CASE WHEN regexp_full_match(trim(amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(TRY_CAST(trim(amount) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(amount) AS DOUBLE) AS DECIMAL(38, 12)) ELSE 0 END AS amt FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at NULLS FIRST,
        event_ts NULLS FIRST, event_name NULLS FIRST, source NULLS FIRST, amount NULLS FIRST, user_id NULLS FIRST) AS rn
    FROM app_events WHERE event_name IN ('purchase', 'refund')) WHERE rn = 1))
SELECT date_trunc('day', event_ts) + INTERVAL 1 DAY AS metric_timestamp, 'app_daily' AS metric_batch_name,
       'user_' || user_id || '_value_last24h' AS metric_name, sum(amt)::DOUBLE AS metric_value
FROM ev WHERE user_id IS NOT NULL GROUP BY user_id, date_trunc('day', event_ts)
