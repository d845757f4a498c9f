-- Events of 2026-11-30 against the seven days before, for every combination of segments.
WITH ev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at NULLS FIRST,
        event_ts NULLS FIRST, event_name NULLS FIRST, source NULLS FIRST, amount NULLS FIRST, user_id NULLS FIRST) AS rn
    FROM app_events) WHERE rn = 1
), e AS (
    SELECT event_name, coalesce(source, '(none)') AS source, coalesce(country, '(none)') AS country,
           coalesce(context.device, '(none)') AS device, coalesce(context.app_version, '(none)') AS app_version,
           event_ts >= TIMESTAMPTZ '2026-11-30 00:00:00+00' AS today
    FROM ev WHERE event_ts >= TIMESTAMPTZ '2026-11-23 00:00:00+00' AND event_ts < TIMESTAMPTZ '2026-12-01 00:00:00+00'
)
SELECT event_name, coalesce(source, '(all)') AS source, coalesce(country, '(all)') AS country, coalesce(device, '(all)') AS device,
       coalesce(app_version, '(all)') AS app_version, count(*) FILTER (today) AS n_day,
       count(*) FILTER (NOT today) / 7 AS baseline, count(*) FILTER (today) - count(*) FILTER (NOT today) / 7 AS change
FROM e GROUP BY event_name, CUBE (e.source, e.country, e.device, e.app_version)
