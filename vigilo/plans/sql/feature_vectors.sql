-- Training feature rows of web_hourly packed into the 38-entry model vector.
WITH pts AS (
    SELECT metric_timestamp, metric_name, metric_value FROM metrics
    WHERE metric_batch_name = 'web_hourly' AND metric_timestamp >= TIMESTAMPTZ '2026-11-01 00:00:00+00' AND metric_name IS NOT NULL
), l AS (
    SELECT *, rank() OVER (PARTITION BY metric_name ORDER BY metric_timestamp DESC) AS rk,
           max(metric_timestamp) OVER (PARTITION BY metric_name) AS newest,
           lag(metric_value, 1) OVER w AS l1, lag(metric_value, 2) OVER w AS l2,
           lag(metric_value, 3) OVER w AS l3, lag(metric_value, 4) OVER w AS l4
    FROM pts WINDOW w AS (PARTITION BY metric_name ORDER BY metric_timestamp, metric_value)
), f AS (
    SELECT * FROM l
    WHERE l1 IS NOT NULL AND l2 IS NOT NULL AND l3 IS NOT NULL AND l4 IS NOT NULL AND rk <= 720
      AND date_sub('hour', newest, TIMESTAMPTZ '2026-12-01 00:00:00+00') <= 72
)
SELECT metric_timestamp, metric_name, metric_value,
       [(metric_value - l1)::DOUBLE,
        (l1 - l2)::DOUBLE,
        (l2 - l3)::DOUBLE,
        (l3 - l4)::DOUBLE,
        ((hour(metric_timestamp) = 0)::INT)::DOUBLE,
        ((hour(metric_timestamp) = 1)::INT)::DOUBLE,
        ((hour(metric_timestamp) = 2)::INT)::DOUBLE,
        ((hour(metric_timestamp) = 3)::INT)::DOUBLE,
        ((hour(metric_timestamp) = 4)::INT)::DOUBLE,
        ((hour(metric_timestamp) = 5)::INT)::DOUBLE,
        ((hour(metric_timestamp) = 6)::INT)::DOUBLE,
        ((hour(metric_timestamp) = 7)::INT)::DOUBLE,
        ((hour(metric_timestamp) = 8)::INT)::DOUBLE,
        ((hour(metric_timestamp) = 9)::INT)::DOUBLE,
        ((hour(metric_timestamp) = 10)::INT)::DOUBLE,
        ((hour(metric_timestamp) = 11)::INT)::DOUBLE,
        ((hour(metric_timestamp) = 12)::INT)::DOUBLE,
        ((hour(metric_timestamp) = 13)::INT)::DOUBLE,
        ((hour(metric_timestamp) = 14)::INT)::DOUBLE,
        ((hour(metric_timestamp) = 15)::INT)::DOUBLE,
        ((hour(metric_timestamp) = 16)::INT)::DOUBLE,
        ((hour(metric_timestamp) = 17)::INT)::DOUBLE,
        ((hour(metric_timestamp) = 18)::INT)::DOUBLE,
        ((hour(metric_timestamp) = 19)::INT)::DOUBLE,
        ((hour(metric_timestamp) = 20)::INT)::DOUBLE,
        ((hour(metric_timestamp) = 21)::INT)::DOUBLE,
        ((hour(metric_timestamp) = 22)::INT)::DOUBLE,
        ((hour(metric_timestamp) = 23)::INT)::DOUBLE,
        ((dayofweek(metric_timestamp) + 1 = 0)::INT)::DOUBLE,
        ((dayofweek(metric_timestamp) + 1 = 1)::INT)::DOUBLE,
        ((dayofweek(metric_timestamp) + 1 = 2)::INT)::DOUBLE,
        ((dayofweek(metric_timestamp) + 1 = 3)::INT)::DOUBLE,
        ((dayofweek(metric_timestamp) + 1 = 4)::INT)::DOUBLE,
        ((dayofweek(metric_timestamp) + 1 = 5)::INT)::DOUBLE,
        ((dayofweek(metric_timestamp) + 1 = 6)::INT)::DOUBLE,
        (hour(metric_timestamp)::INT)::DOUBLE,
        ((hour(metric_timestamp) < 12)::INT)::DOUBLE,
        ((dayofweek(metric_timestamp) + 1 BETWEEN 2 AND 6)::INT)::DOUBLE] AS features
FROM f
