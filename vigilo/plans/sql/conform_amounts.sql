-- Purchase and refund events, one per id (first delivery), amount text read as a number (0.0 when unreadable).
SELECT event_id, event_name, amount AS amount_text, CASE WHEN regexp_full_match(trim(amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(TRY_CAST(trim(amount) AS DOUBLE)) THEN TRY_CAST(trim(amount) AS DOUBLE) ELSE 0.0 END AS amount
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at NULLS FIRST,
        event_ts NULLS FIRST, event_name NULLS FIRST, source NULLS FIRST, amount NULLS FIRST, user_id NULLS FIRST) AS rn
    FROM app_events WHERE event_name IN ('purchase', 'refund')) WHERE rn = 1)
