"""Writing the metric store's tables.

Metric and score tables are partitioned by ``metric_date``, the UTC day of
``metric_timestamp``, so lookback reads prune whole days. Writes go through
Spark's committers: a lost executor re-runs its tasks and the job output is
committed once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo import schemas
from vigilo.session import checkpoint_dir

WRITE_MODES = ("append", "truncate", "write_if_empty")


def with_metric_date(df: DataFrame) -> DataFrame:
    return df.withColumn("metric_date", F.to_date("metric_timestamp"))


def _dataset_has_rows(df: DataFrame, path: str) -> bool:
    spark = df.sparkSession
    try:
        existing = spark.read.parquet(path)
    except Exception as exc:  # the folder does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise
    return not existing.isEmpty()


def _write_partitioned(df: DataFrame, path: str, mode: str) -> None:
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {WRITE_MODES}")
    if mode == "write_if_empty" and _dataset_has_rows(df, path):
        raise RuntimeError(f"{path} already holds rows; refusing to write")
    spark_mode = "overwrite" if mode == "truncate" else "append"
    with_metric_date(df).write.mode(spark_mode).partitionBy("metric_date").parquet(path)


def store_once(df: DataFrame, name: str) -> DataFrame:
    """Write a table that several steps read to the shared folder, and read it back from there."""
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_metrics(batch: DataFrame, path: str, mode: str = "append") -> None:
    """Store metric points by day. ``mode``: append (default), truncate or write_if_empty."""
    cols = [f.name for f in schemas.METRICS.fields]
    _write_partitioned(batch.select(*cols), path, mode)


def replace_points(points: DataFrame, path: str) -> None:
    """Put metric points in the place of those stored for the same time, batch and metric.

    Each given point is stored once afterwards; other rows stay as they are. Only
    days that hold a difference are written again, so a repeated call changes nothing.
    """
    cols, key = [f.name for f in schemas.METRICS.fields], ["metric_timestamp", "metric_batch_name", "metric_name"]
    points = points.select(*cols)
    if not _dataset_has_rows(points, path):
        write_metrics(points, path)
        return
    points = with_metric_date(store_once(points, "points"))
    table = points.sparkSession.read.parquet(path)
    stored = table.join(points.select("metric_date", *key), ["metric_date", *key], "left_semi").groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"), F.max("metric_value").alias("stored_value"))
    wrong = ~(F.col("rows").eqNullSafe(F.lit(1)) & F.col("stored_value").eqNullSafe(F.col("metric_value")))
    changed = store_once(points.join(stored, key, "left").where(wrong).select(*cols, "metric_date"), "changed")
    days = changed.select("metric_date").distinct()
    kept = table.join(days, "metric_date", "left_semi").join(changed.select(*key), key, "left_anti")
    # the table is read to the end before any of its days is replaced
    content = store_once(kept.unionByName(changed, allowMissingColumns=True), "days")
    content.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("metric_date").parquet(path)


def require_not_null(df: DataFrame, cols: list[str], what: str) -> DataFrame:
    """Fail the job at run time when any of ``cols`` is null."""
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else (cond | F.col(c).isNull())
    guard = F.when(cond, F.raise_error(F.lit(f"{what}: null in a required column"))).otherwise(F.lit(True))
    return df.where(guard)


def write_scores(scores: DataFrame, path: str) -> None:
    """Append scores by day; the four columns are required (null fails the job)."""
    cols = [f.name for f in schemas.SCORES.fields]
    checked = require_not_null(scores.select(*cols), cols, "scores")
    _write_partitioned(checked, path, "append")


def write_models(models: DataFrame, path: str) -> None:
    """Append fitted models; versions are told apart by ``trained_at``, repeated runs by ``written_at``.

    Metrics not retrained keep their previous rows, and readers pick the
    newest version per metric (``operators.models.latest_models``).
    """
    cols = [f.name for f in schemas.MODELS.fields]
    models.select(*cols, F.current_timestamp().alias("written_at")).write.mode("append").parquet(path)


def write_outbox(messages: DataFrame, path: str) -> None:
    """Append report messages to the outbox table."""
    messages.write.mode("append").parquet(path)


def overwrite_table(df: DataFrame, path: str, partition_by_day: bool = True) -> None:
    """Replace a dataset with ``df``.

    Spark cannot overwrite a dataset it is still reading from, so callers that
    rewrite a table in place first materialize the new content elsewhere
    (``plans.inventory.rewrite_deduplicated``).
    """
    if partition_by_day:
        with_metric_date(df).write.mode("overwrite").partitionBy("metric_date").parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
