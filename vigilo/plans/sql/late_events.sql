-- Deliveries whose event time is more than 5 minutes behind the newest event time received strictly earlier.
WITH r AS (
    SELECT event_id, event_ts, received_at,
           max(event_ts) OVER (ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS seen
    FROM app_events
)
SELECT event_id, event_ts, received_at, date_sub('second', event_ts, seen) AS behind_seconds
FROM r WHERE seen IS NOT NULL AND event_ts < seen - INTERVAL 5 MINUTE
