-- Share of error events per app version and day, and the number of users ever seen, timed at the run.
SELECT date_trunc('day', event_ts) + INTERVAL 1 DAY AS metric_timestamp, 'app_custom' AS metric_batch_name,
       'error_share_' || context.app_version || '_last24h' AS metric_name,
       count(DISTINCT event_id) FILTER (WHERE event_name = 'error') / count(DISTINCT event_id) AS metric_value
FROM app_events WHERE context.app_version IS NOT NULL GROUP BY ALL
UNION ALL
SELECT TIMESTAMP '2026-12-01', 'app_custom', 'users_seen_total', count(DISTINCT user_id)::DOUBLE FROM app_events
