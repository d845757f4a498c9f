"""Jobs over the registry of saved training runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.functions.columns import hours_between, ts_lit
from vigilo.operators.models import latest_registry_rows
from vigilo.plans.defaults import REPORT_HOUR, WEB_BATCH, WEB_SCORE
from vigilo.config import FeatureParams
from vigilo.operators import features as FT
from vigilo.sources.tables import read_table

SERIES = ["metric_batch_name", "metric_name"]


def latest_model_per_metric(spark: SparkSession, root: str) -> DataFrame:
    """The current model of each metric: newest ``trained_at``, then greatest ``model_id``."""
    reg = read_table(spark, root, "model_registry")
    return latest_registry_rows(reg).select(
        "metric_batch_name", "metric_name", "model_id", "model_type", "trained_at", "n_train",
        "feature_cols", "model_path")


def training_summary(spark: SparkSession, root: str) -> DataFrame:
    """Runs, rows used by the current model and fit time spent, per metric.

    One aggregation: the current version is the greatest
    ``(trained_at, model_id)`` pair, carried with its row count.
    """
    reg = read_table(spark, root, "model_registry")
    latest = F.max(F.struct("trained_at", "model_id", "n_train"))
    g = reg.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_versions"),
        latest.alias("_latest"),
        F.sum("train_seconds").alias("total_train_seconds"),
        F.max("n_train").alias("max_n_train"))
    return g.select(*SERIES, "n_versions",
                    F.col("_latest.trained_at").alias("latest_trained_at"),
                    F.col("_latest.n_train").alias("latest_n_train"),
                    F.col("_latest.model_id").alias("latest_model_id"),
                    "total_train_seconds", "max_n_train")


def model_staleness(spark: SparkSession, root: str, now: dt.datetime = REPORT_HOUR) -> DataFrame:
    """Age of each metric's current model and the points that arrived after it was trained.

    The point table is the large side: it is joined to the one-row-per-metric
    model list (Spark broadcasts that list when its measured size allows,
    and otherwise splits skewed metrics across tasks), aggregated per metric,
    and only then attached back to the model list.
    """
    models = latest_registry_rows(read_table(spark, root, "model_registry")).select(*SERIES, "trained_at")
    pts = read_table(spark, root, "metrics").select(*SERIES, "metric_timestamp")
    agg = (pts.join(models, SERIES, "inner")
              .groupBy(*SERIES)
              .agg(F.count(F.when(F.col("metric_timestamp") > F.col("trained_at"), 1)).alias("points_since"),
                   F.max("metric_timestamp").alias("newest_ts")))
    out = models.join(agg, SERIES, "left")
    return out.select(*SERIES, "trained_at",
                      hours_between(F.col("trained_at"), ts_lit(now)).alias("model_age_hours"),
                      F.coalesce("points_since", F.lit(0)).cast("bigint").alias("points_since"),
                      "newest_ts")


def metrics_without_model(spark: SparkSession, root: str, batch: str = WEB_BATCH,
                          params: FeatureParams = WEB_SCORE, as_of: dt.datetime = REPORT_HOUR) -> DataFrame:
    """Metrics that scoring needs a model for but that have none saved under their name."""
    f = FT.build_features(read_table(spark, root, "metrics"), batch, params, as_of)
    need = f.groupBy("metric_name").agg(F.max("metric_timestamp").alias("newest_ts"))
    have = read_table(spark, root, "model_registry").select("metric_name")
    return need.join(have, "metric_name", "left_anti")
