-- Each event once: the copy with the earliest received_at (ties by payload).
SELECT event_id, event_ts, received_at, source, event_name, user_id, amount, country, user_agent, context
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at NULLS FIRST,
        event_ts NULLS FIRST, event_name NULLS FIRST, source NULLS FIRST, amount NULLS FIRST, user_id NULLS FIRST) AS rn
    FROM app_events) WHERE rn = 1)
