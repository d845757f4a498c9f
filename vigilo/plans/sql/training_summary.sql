-- Training runs, current rows used and fit time per metric.
WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY metric_batch_name, metric_name ORDER BY trained_at DESC, model_id DESC) AS rn
                   FROM model_registry) WHERE rn = 1
)
SELECT r.metric_batch_name, r.metric_name, count(*) AS n_versions, any_value(l.trained_at) AS latest_trained_at,
       any_value(l.n_train) AS latest_n_train, any_value(l.model_id) AS latest_model_id,
       sum(r.train_seconds) AS total_train_seconds, max(r.n_train) AS max_n_train
FROM model_registry r JOIN latest l ON r.metric_batch_name = l.metric_batch_name AND r.metric_name = l.metric_name
GROUP BY r.metric_batch_name, r.metric_name
