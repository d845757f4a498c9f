"""Reading the metric store's tables.

A store is a folder holding one Parquet dataset per table
(``<root>/<name>.parquet``). Datasets written by this library are partitioned
by ``metric_date`` (the UTC day of ``metric_timestamp``); datasets without
that column are read as they are. Every lookback filter is stated on the
timestamp and, when the partition column exists, also on ``metric_date`` so
that Spark prunes whole day folders.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.functions.columns import ts_lit
from vigilo.session import ensure_utc


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; hours and days of its timestamps are UTC from here on."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(root, name))


def since(df: DataFrame, start: dt.datetime, until: dt.datetime | None = None,
          ts_col: str = "metric_timestamp") -> DataFrame:
    """Rows with ``start <= ts`` (and ``ts <= until`` when given).

    Adds the matching ``metric_date`` bound when the frame carries the day
    partition column, so a partitioned dataset is pruned.
    """
    cond: Column = F.col(ts_col) >= ts_lit(start)
    if until is not None:
        cond = cond & (F.col(ts_col) <= ts_lit(until))
    if "metric_date" in df.columns:
        cond = cond & (F.col("metric_date") >= F.lit(start.date()))
        if until is not None:
            cond = cond & (F.col("metric_date") <= F.lit(until.date()))
    return df.where(cond)


def scan_metrics(metrics: DataFrame, batch: str | None, as_of: dt.datetime, days: int | None,
                 until: dt.datetime | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """One batch's points with ``metric_timestamp >= as_of - days``.

    The bound is inclusive and there is no upper bound unless ``until`` is
    given (backfills), so points after ``as_of`` stay. ``batch=None`` keeps
    every batch; ``days=None`` keeps all history.
    """
    df = metrics
    if batch is not None:
        df = df.where(F.col("metric_batch_name") == F.lit(batch))
    if days is not None:
        df = since(df, as_of - dt.timedelta(days=days), until)
    elif until is not None:
        df = df.where(F.col("metric_timestamp") <= ts_lit(until))
    base = ["metric_timestamp", "metric_batch_name", "metric_name", "metric_value"]
    return df.select(*base, *[c for c in extra if c not in base])
