-- For each whole hour and source: minutes since its newest row was received, and rows received so far.
WITH hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(received_at) + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND),
                                  date_trunc('hour', max(received_at) + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS t
    FROM app_events
), numbered AS (
    SELECT source, received_at, row_number() OVER (PARTITION BY source ORDER BY received_at) AS n FROM app_events
), latest AS (
    SELECT source, received_at, max(n) AS n FROM numbered GROUP BY ALL
), found AS (
    SELECT t, l.source, l.received_at, l.n FROM (SELECT t, source FROM hours, (SELECT DISTINCT source FROM app_events)) h
    ASOF JOIN latest l ON h.source = l.source AND h.t >= l.received_at
)
SELECT t AS metric_timestamp, 'table_health' AS metric_batch_name, source || '_minutes_since_update' AS metric_name,
       (epoch_us(t) - epoch_us(received_at)) / 60000000 AS metric_value FROM found
UNION ALL
SELECT t, 'table_health', source || '_row_count', n::DOUBLE FROM found
