-- Effective parameters of each batch: its own settings, else the defaults.
SELECT metric_batch_name,
       coalesce(train_max_n, 720) AS train_max_n, coalesce(train_max_n_days_ago, 30) AS train_max_n_days_ago,
       coalesce(train_metric_last_updated_hours_ago_max, 72) AS train_metric_last_updated_hours_ago_max,
       coalesce(preprocess_n_lags, 2) AS preprocess_n_lags,
       coalesce(preprocess_feature_hour_of_day, true) AS preprocess_feature_hour_of_day,
       coalesce(preprocess_feature_is_am, true) AS preprocess_feature_is_am,
       coalesce(preprocess_feature_is_weekday, true) AS preprocess_feature_is_weekday,
       coalesce(model_type, 'iforest') AS model_type,
       coalesce(model_params, {'contamination': 0.05, 'n_estimators': 250}) AS model_params,
       coalesce(score_max_n, 1) AS score_max_n, coalesce(score_max_n_days_ago, 7) AS score_max_n_days_ago,
       coalesce(score_metric_last_updated_hours_ago_max, 48) AS score_metric_last_updated_hours_ago_max,
       coalesce(alert_smooth_n, 3) AS alert_smooth_n, coalesce(alert_status_threshold, 0.9) AS alert_status_threshold,
       coalesce(alert_max_n, 72) AS alert_max_n, coalesce(alert_max_n_days_ago, 7) AS alert_max_n_days_ago,
       coalesce(alert_window_last_n, 1) AS alert_window_last_n,
       coalesce(alert_metric_last_updated_hours_ago_max, 48) AS alert_metric_last_updated_hours_ago_max,
       coalesce(alert_metric_name_n_observations_min, 14) AS alert_metric_name_n_observations_min,
       coalesce(debug_alert_always, false) AS debug_alert_always
FROM batch_config
