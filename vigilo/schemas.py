"""Fixed table schemas of the metric store."""

from __future__ import annotations

from pyspark.sql import types as T

METRICS = T.StructType([
    T.StructField("metric_timestamp", T.TimestampType()),
    T.StructField("metric_batch_name", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("metric_value", T.DoubleType()),
])

SCORES = T.StructType([
    T.StructField("metric_timestamp", T.TimestampType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("prob_normal", T.DoubleType()),
    T.StructField("prob_anomaly", T.DoubleType()),
])

ALERT_ROWS = T.StructType([
    T.StructField("metric_timestamp", T.TimestampType()),
    T.StructField("metric_batch_name", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("metric_value", T.DoubleType()),
    T.StructField("prob_anomaly_smooth", T.DoubleType()),
    T.StructField("alert_status", T.IntegerType()),
])

MODEL_PARAMS = T.StructType([
    T.StructField("contamination", T.DoubleType()),
    T.StructField("n_estimators", T.IntegerType()),
])

# One row per fitted model. ``model`` is the serialized forest (see
# ``operators.forest``); the other columns describe the training run.
MODELS = T.StructType([
    T.StructField("metric_name", T.StringType()),
    T.StructField("metric_batch_name", T.StringType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("feature_cols", T.ArrayType(T.StringType())),
    T.StructField("model", T.BinaryType()),
    T.StructField("train_seconds", T.DoubleType()),
])

OUTBOX = T.StructType([
    T.StructField("metric_batch_name", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("recipients", T.ArrayType(T.StringType())),
    T.StructField("subject", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("first_ts", T.TimestampType()),
    T.StructField("last_ts", T.TimestampType()),
    T.StructField("n_points", T.IntegerType()),
])
