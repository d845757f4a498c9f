-- The newest web_hourly feature rows next to their stored scores, as (field, value) pairs.
WITH pts AS (
    SELECT metric_timestamp, metric_name, metric_value FROM metrics
    WHERE metric_batch_name = 'web_hourly' AND metric_timestamp >= TIMESTAMPTZ '2026-11-24 00:00:00+00' AND metric_name IS NOT NULL
), l AS (
    SELECT *, rank() OVER (PARTITION BY metric_name ORDER BY metric_timestamp DESC) AS rk,
           max(metric_timestamp) OVER (PARTITION BY metric_name) AS newest,
           lag(metric_value, 1) OVER w AS l1, lag(metric_value, 2) OVER w AS l2,
           lag(metric_value, 3) OVER w AS l3, lag(metric_value, 4) OVER w AS l4
    FROM pts WINDOW w AS (PARTITION BY metric_name ORDER BY metric_timestamp, metric_value)
), f AS (
    SELECT * FROM l
    WHERE l1 IS NOT NULL AND l2 IS NOT NULL AND l3 IS NOT NULL AND l4 IS NOT NULL AND rk <= 1
      AND date_sub('hour', newest, TIMESTAMPTZ '2026-12-01 00:00:00+00') <= 48
), fx AS (
    SELECT metric_name, metric_timestamp, metric_value, (metric_value - l1)::DOUBLE AS x_metric_value_lag0_diff, (l1 - l2)::DOUBLE AS x_metric_value_lag1_diff, (l2 - l3)::DOUBLE AS x_metric_value_lag2_diff, (l3 - l4)::DOUBLE AS x_metric_value_lag3_diff, ((hour(metric_timestamp) = 0)::INT)::DOUBLE AS x_hour_is_0, ((hour(metric_timestamp) = 1)::INT)::DOUBLE AS x_hour_is_1, ((hour(metric_timestamp) = 2)::INT)::DOUBLE AS x_hour_is_2, ((hour(metric_timestamp) = 3)::INT)::DOUBLE AS x_hour_is_3, ((hour(metric_timestamp) = 4)::INT)::DOUBLE AS x_hour_is_4, ((hour(metric_timestamp) = 5)::INT)::DOUBLE AS x_hour_is_5, ((hour(metric_timestamp) = 6)::INT)::DOUBLE AS x_hour_is_6, ((hour(metric_timestamp) = 7)::INT)::DOUBLE AS x_hour_is_7, ((hour(metric_timestamp) = 8)::INT)::DOUBLE AS x_hour_is_8, ((hour(metric_timestamp) = 9)::INT)::DOUBLE AS x_hour_is_9, ((hour(metric_timestamp) = 10)::INT)::DOUBLE AS x_hour_is_10, ((hour(metric_timestamp) = 11)::INT)::DOUBLE AS x_hour_is_11, ((hour(metric_timestamp) = 12)::INT)::DOUBLE AS x_hour_is_12, ((hour(metric_timestamp) = 13)::INT)::DOUBLE AS x_hour_is_13, ((hour(metric_timestamp) = 14)::INT)::DOUBLE AS x_hour_is_14, ((hour(metric_timestamp) = 15)::INT)::DOUBLE AS x_hour_is_15, ((hour(metric_timestamp) = 16)::INT)::DOUBLE AS x_hour_is_16, ((hour(metric_timestamp) = 17)::INT)::DOUBLE AS x_hour_is_17, ((hour(metric_timestamp) = 18)::INT)::DOUBLE AS x_hour_is_18, ((hour(metric_timestamp) = 19)::INT)::DOUBLE AS x_hour_is_19, ((hour(metric_timestamp) = 20)::INT)::DOUBLE AS x_hour_is_20, ((hour(metric_timestamp) = 21)::INT)::DOUBLE AS x_hour_is_21, ((hour(metric_timestamp) = 22)::INT)::DOUBLE AS x_hour_is_22, ((hour(metric_timestamp) = 23)::INT)::DOUBLE AS x_hour_is_23, ((dayofweek(metric_timestamp) + 1 = 0)::INT)::DOUBLE AS x_dayofweek_is_0, ((dayofweek(metric_timestamp) + 1 = 1)::INT)::DOUBLE AS x_dayofweek_is_1, ((dayofweek(metric_timestamp) + 1 = 2)::INT)::DOUBLE AS x_dayofweek_is_2, ((dayofweek(metric_timestamp) + 1 = 3)::INT)::DOUBLE AS x_dayofweek_is_3, ((dayofweek(metric_timestamp) + 1 = 4)::INT)::DOUBLE AS x_dayofweek_is_4, ((dayofweek(metric_timestamp) + 1 = 5)::INT)::DOUBLE AS x_dayofweek_is_5, ((dayofweek(metric_timestamp) + 1 = 6)::INT)::DOUBLE AS x_dayofweek_is_6, (hour(metric_timestamp)::INT)::DOUBLE AS x_hour_of_day, ((hour(metric_timestamp) < 12)::INT)::DOUBLE AS x_is_am, ((dayofweek(metric_timestamp) + 1 BETWEEN 2 AND 6)::INT)::DOUBLE AS x_is_weekday
    FROM f
), j AS (
    SELECT fx.*, s.prob_normal::DOUBLE AS prob_normal, s.prob_anomaly::DOUBLE AS prob_anomaly
    FROM fx JOIN metrics_scored s ON fx.metric_name = s.metric_name AND fx.metric_timestamp = s.metric_timestamp
)
SELECT metric_name, metric_timestamp, metric_value, field, value
FROM j UNPIVOT (value FOR field IN (x_metric_value_lag0_diff, x_metric_value_lag1_diff, x_metric_value_lag2_diff, x_metric_value_lag3_diff, x_hour_is_0, x_hour_is_1, x_hour_is_2, x_hour_is_3, x_hour_is_4, x_hour_is_5, x_hour_is_6, x_hour_is_7, x_hour_is_8, x_hour_is_9, x_hour_is_10, x_hour_is_11, x_hour_is_12, x_hour_is_13, x_hour_is_14, x_hour_is_15, x_hour_is_16, x_hour_is_17, x_hour_is_18, x_hour_is_19, x_hour_is_20, x_hour_is_21, x_hour_is_22, x_hour_is_23, x_dayofweek_is_0, x_dayofweek_is_1, x_dayofweek_is_2, x_dayofweek_is_3, x_dayofweek_is_4, x_dayofweek_is_5, x_dayofweek_is_6, x_hour_of_day, x_is_am, x_is_weekday, prob_normal, prob_anomaly))
