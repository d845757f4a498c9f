"""Jobs over the metric table itself: inventory, freshness, data quality and features.

Per-metric reports group by batch and exact metric name (case, white space
and Unicode form make distinct metrics); null names are left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilo.config import FeatureParams
from vigilo.functions.columns import hour_end, hours_between, is_finite, ts_lit
from vigilo.operators import features as FT
from vigilo.plans.defaults import INFRA_BATCH, REPORT_HOUR, WEB_ALERT, WEB_BATCH, WEB_TRAIN
from vigilo.sources.sinks import overwrite_table
from vigilo.sources.tables import read_table, scan_metrics

SERIES = ("metric_batch_name", "metric_name")


def _named(metrics: DataFrame) -> DataFrame:
    return metrics.where(F.col("metric_name").isNotNull())


def scan_metric_lookback(spark: SparkSession, root: str, batch: str = WEB_BATCH, days: int = WEB_ALERT.days,
                         as_of: dt.datetime = REPORT_HOUR) -> DataFrame:
    """A batch's points since ``as_of - days`` (inclusive, no upper bound)."""
    return scan_metrics(read_table(spark, root, "metrics"), batch, as_of, days)


def recency_rank(spark: SparkSession, root: str) -> DataFrame:
    """Every point ranked newest first within its batch and metric; ties share a rank."""
    m = _named(read_table(spark, root, "metrics"))
    return FT.recency_rank_by_hour(m, SERIES).select("metric_timestamp", "metric_batch_name", "metric_name",
                                                     "metric_value", "metric_recency_rank")


def latest_points(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The newest ``n`` ranks of every metric, ties at the cut kept."""
    m = _named(read_table(spark, root, "metrics"))
    return FT.latest_n(m, n, SERIES).select("metric_timestamp", "metric_batch_name", "metric_name",
                                            "metric_value", "metric_recency_rank")


def hourly_metric_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Count, least, mean and greatest finite value of every metric and hour, stamped with the hour's end."""
    return roll_up(read_table(spark, root, "metrics"))


def roll_up(metrics: DataFrame) -> DataFrame:
    """One row per metric and hour. Repeated rows count once; different values at one time all count."""
    points = _named(metrics).where(is_finite(F.col("metric_value")))
    points = points.select(*SERIES, "metric_timestamp", "metric_value").distinct()
    return points.groupBy(*SERIES, hour_end(F.col("metric_timestamp")).alias("metric_timestamp")).agg(
        F.count(F.lit(1)).alias("n_points"), F.min("metric_value").alias("min_value"),
        F.avg("metric_value").alias("mean_value"), F.max("metric_value").alias("max_value"))


def metric_freshness(spark: SparkSession, root: str, now: dt.datetime = REPORT_HOUR,
                     max_age_h: int = 24) -> DataFrame:
    """Newest point and age in whole hours of every metric, with a freshness flag."""
    m = _named(read_table(spark, root, "metrics"))
    g = m.groupBy(*SERIES).agg(F.max("metric_timestamp").alias("newest_ts"), F.count(F.lit(1)).alias("n_points"))
    g = g.withColumn("hours_since_update", hours_between(F.col("newest_ts"), ts_lit(now)))
    return g.select(*SERIES, "newest_ts", "hours_since_update", "n_points",
                    (F.col("hours_since_update") <= F.lit(max_age_h)).alias("is_fresh"))


def metric_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Metrics per batch with point count, distinct timestamps and time span."""
    m = _named(read_table(spark, root, "metrics"))
    return m.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("metric_timestamp").alias("n_timestamps"),
        F.min("metric_timestamp").alias("first_ts"),
        F.max("metric_timestamp").alias("last_ts"))


def deduplicate(metrics: DataFrame) -> DataFrame:
    """Drop exact repeated points; NaN equals NaN and null equals null here.

    Points with the same name and time but different values all stay.
    """
    return metrics.select("metric_timestamp", "metric_batch_name", "metric_name", "metric_value").distinct()


def deduplicate_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The metric table without exact repeated points."""
    return deduplicate(read_table(spark, root, "metrics"))


def rewrite_deduplicated(spark: SparkSession, path: str, staging: str) -> None:
    """Replace the metric dataset at ``path`` with its deduplicated rows, partitioned by day.

    Spark cannot overwrite a dataset while reading it, so the clean rows are
    first written to ``staging`` (a folder on the same shared storage) and
    then copied over the original.
    """
    overwrite_table(deduplicate(spark.read.parquet(path)), staging)
    cleaned = spark.read.parquet(staging).drop("metric_date")
    overwrite_table(cleaned, path)


def duplicate_point_report(spark: SparkSession, root: str) -> DataFrame:
    """Points stored more than once, with whether the copies disagree on the value."""
    m = _named(read_table(spark, root, "metrics"))
    v = F.col("metric_value")
    finite_or_inf = F.when(~F.isnan(v), v)
    g = m.groupBy("metric_batch_name", "metric_name", "metric_timestamp").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(v).alias("n_values"),
        F.min(finite_or_inf).alias("min_value"),
        F.max(finite_or_inf).alias("max_value"))
    return g.where(F.col("n_rows") > 1).withColumn("conflicting", F.col("n_values") > 1)


def metric_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Names that would collide in models and scores: one name in several batches,
    or names equal after trimming outer spaces and lower-casing."""
    m = _named(read_table(spark, root, "metrics"))
    pairs = m.select("metric_batch_name", "metric_name").distinct()
    pairs = pairs.withColumn("folded_name", F.lower(F.trim(F.col("metric_name"))))
    g = pairs.groupBy("folded_name").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.array_sort(F.collect_set("metric_name")).alias("names"),
        F.array_sort(F.collect_set("metric_batch_name")).alias("batches"))
    return g.where(F.col("n_pairs") > 1).select("folded_name", "names", "batches")


def nonfinite_values(spark: SparkSession, root: str) -> DataFrame:
    """Metrics whose values include NaN or infinities, with counts and the first bad time."""
    m = _named(read_table(spark, root, "metrics"))
    v = F.col("metric_value")
    nan, pos, neg = F.isnan(v), v == F.lit(float("inf")), v == F.lit(float("-inf"))
    bad = m.where(nan | pos | neg)
    return bad.groupBy(*SERIES).agg(
        F.count(F.when(nan, 1)).alias("n_nan"),
        F.count(F.when(pos, 1)).alias("n_pos_inf"),
        F.count(F.when(neg, 1)).alias("n_neg_inf"),
        F.min("metric_timestamp").alias("first_bad_ts"))


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar feature columns for every distinct timestamp of the metric table."""
    ts = read_table(spark, root, "metrics").select("metric_timestamp").distinct()
    return FT.calendar_features(ts)


def lag_differences(spark: SparkSession, root: str, batch: str = INFRA_BATCH, n_lags: int = 2, days: int = 14,
                    as_of: dt.datetime = REPORT_HOUR) -> DataFrame:
    """Row-wise lag differences of every point of a batch in the lookback."""
    m = scan_metrics(read_table(spark, root, "metrics"), batch, as_of, days)
    lagged = FT.lag_differences(FT.chunked_lags(m, n_lags), n_lags)
    return lagged.select("metric_timestamp", "metric_name", "metric_value", *FT.diff_names(n_lags))


def build_features(spark: SparkSession, root: str, batch: str = WEB_BATCH, params: FeatureParams = WEB_TRAIN,
                   as_of: dt.datetime = REPORT_HOUR) -> DataFrame:
    """Feature rows of one batch as training uses them."""
    return FT.build_features(read_table(spark, root, "metrics"), batch, params, as_of)


def feature_vectors(spark: SparkSession, root: str, batch: str = WEB_BATCH, params: FeatureParams = WEB_TRAIN,
                    as_of: dt.datetime = REPORT_HOUR) -> DataFrame:
    """Feature rows packed into the ordered vector a model consumes."""
    f = FT.build_features(read_table(spark, root, "metrics"), batch, params, as_of)
    return FT.feature_vectors(f, FT.feature_names(params))


def shuffle_rows(vectors: DataFrame, seed: int) -> DataFrame:
    """Number each metric's rows 1..n in a random order fixed by ``seed`` and the rows alone.

    The order key is a hash of the seed and the row's content, so neither
    partitioning nor input order changes it; identical rows are interchangeable.
    """
    key = F.xxhash64(F.lit(seed), F.col("metric_name"), F.col("metric_timestamp"), F.col("metric_value"),
                     F.col("features"))
    w = Window.partitionBy("metric_name").orderBy(key, F.col("metric_timestamp"))
    return vectors.withColumn("position", F.row_number().over(w).cast("int"))


def shuffle_training_rows(spark: SparkSession, root: str, seed: int = 7, batch: str = WEB_BATCH,
                          params: FeatureParams = WEB_TRAIN, as_of: dt.datetime = REPORT_HOUR) -> DataFrame:
    """Training rows of each metric in a reproducible random order."""
    f = FT.build_features(read_table(spark, root, "metrics"), batch, params, as_of)
    v = FT.feature_vectors(FT.finite_rows(f, params.n_lags), FT.feature_names(params))
    return shuffle_rows(v, seed).select("metric_name", "metric_timestamp", "metric_value", "position")
