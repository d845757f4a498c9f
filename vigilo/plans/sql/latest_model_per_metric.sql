-- Current registry row per batch and metric: newest trained_at, then greatest model_id.
SELECT metric_batch_name, metric_name, model_id, model_type, trained_at, n_train, feature_cols, model_path
FROM (SELECT *, row_number() OVER (PARTITION BY metric_batch_name, metric_name ORDER BY trained_at DESC, model_id DESC) AS rn
      FROM model_registry) WHERE rn = 1
