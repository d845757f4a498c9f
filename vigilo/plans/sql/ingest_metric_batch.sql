-- Hourly app metrics over raw events (each event id once, first delivery), hour t covering [t - 1 h, t).
WITH ev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at NULLS FIRST,
        event_ts NULLS FIRST, event_name NULLS FIRST, source NULLS FIRST, amount NULLS FIRST, user_id NULLS FIRST) AS rn
    FROM app_events) WHERE rn = 1
), c AS (
    SELECT date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS t, event_name, count(*) AS n FROM ev GROUP BY ALL
), amt AS (
    SELECT date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS t, sum(CASE WHEN regexp_full_match(trim(amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(TRY_CAST(trim(amount) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(amount) AS DOUBLE) AS DECIMAL(38, 12)) ELSE 0 END)::DOUBLE AS v
    FROM ev WHERE event_name = 'purchase' GROUP BY ALL
)
SELECT t AS metric_timestamp, 'app_hourly' AS metric_batch_name, event_name || '_count_last1h' AS metric_name,
       n::DOUBLE AS metric_value FROM c
UNION ALL
SELECT t, 'app_hourly', 'purchase_amount_last1h', v FROM amt
UNION ALL
SELECT p.t, 'app_hourly', 'purchase_per_pageview_last1h', p.n / v.n
FROM c p JOIN c v ON p.t = v.t AND p.event_name = 'purchase' AND v.event_name = 'pageview'
