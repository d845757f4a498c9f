-- Hourly app metrics that differ between the events seen five minutes past the hour and all events.
WITH ev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at NULLS FIRST,
        event_ts NULLS FIRST, event_name NULLS FIRST, source NULLS FIRST, amount NULLS FIRST, user_id NULLS FIRST) AS rn
    FROM app_events) WHERE rn = 1
), h AS (
    SELECT date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS t, event_name, received_at,
           CASE WHEN regexp_full_match(trim(amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(trim(amount) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(amount) AS DOUBLE) AS DECIMAL(38, 12)) ELSE 0 END AS v
    FROM ev
), c AS (
    SELECT t, event_name, max(received_at) AS complete_at, count(*) AS n, sum(v)::DOUBLE AS v,
           nullif(count(*) FILTER (received_at <= t + INTERVAL 5 MINUTE), 0) AS seen_n,
           (sum(v) FILTER (received_at <= t + INTERVAL 5 MINUTE))::DOUBLE AS seen_v
    FROM h GROUP BY ALL
), points AS (
    SELECT t, event_name || '_count_last1h' AS metric_name, seen_n::DOUBLE AS stored_value, n::DOUBLE AS correct_value, complete_at FROM c
    UNION ALL
    SELECT t, 'purchase_amount_last1h', seen_v, v, complete_at FROM c WHERE event_name = 'purchase'
    UNION ALL
    SELECT p.t, 'purchase_per_pageview_last1h', p.seen_n / w.seen_n, p.n / w.n, greatest(p.complete_at, w.complete_at)
    FROM c p JOIN c w ON p.t = w.t AND p.event_name = 'purchase' AND w.event_name = 'pageview'
)
SELECT t AS metric_timestamp, 'app_hourly' AS metric_batch_name, metric_name, stored_value, correct_value, complete_at
FROM points WHERE stored_value IS DISTINCT FROM correct_value
