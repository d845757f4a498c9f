"""Ingest jobs: raw application events into metric batches.

Each job returns the rows it computes; given ``out`` (a metric dataset
path) it also stores them, appending by default, partitioned by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilo.operators import ingest as IG
from vigilo.plans.defaults import APP_DAILY, APP_HOURLY
from vigilo.sources.sinks import replace_points, store_once, write_metrics
from vigilo.sources.tables import read_table


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "app_events")


def deduplicate_events(spark: SparkSession, root: str) -> DataFrame:
    """Each event once: the copy with the earliest ``received_at``."""
    return IG.deduplicate_events(_events(spark, root))


def conform_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase and refund event with its amount text read as a number (0.0 when unreadable)."""
    return IG.money_amounts(_events(spark, root)).select("event_id", "event_name", "amount_text", "amount")


def daily_user_amounts(spark: SparkSession, root: str, batch: str = APP_DAILY) -> DataFrame:
    """One daily money series per user in the long metric format."""
    return IG.daily_user_amounts(_events(spark, root), batch)


def signup_churn_ratio(spark: SparkSession, root: str, batch: str = APP_DAILY) -> DataFrame:
    """Daily signups over churn at equal day ends."""
    return IG.signup_churn_ratio(_events(spark, root), batch)


def late_events(spark: SparkSession, root: str, delay_seconds: int = 300) -> DataFrame:
    """Deliveries a five-minute event-time watermark may drop as too late."""
    return IG.late_deliveries(_events(spark, root), delay_seconds)


def ingest_metric_batch(spark: SparkSession, root: str, batch: str = APP_HOURLY, out: str | None = None,
                        mode: str = "append") -> DataFrame:
    """Hourly app metric batch over raw events; stored to ``out`` when given."""
    rows = IG.hourly_batch(_events(spark, root), batch)
    if out is not None:
        write_metrics(rows, out, mode)
    return rows


def ingest_daily_batch(spark: SparkSession, root: str, batch: str = APP_DAILY, out: str | None = None,
                       mode: str = "append") -> DataFrame:
    """Daily app metric batch (per-user money series and the signup-churn ratio); stored to ``out`` when given."""
    rows = IG.daily_batch(_events(spark, root), batch)
    if out is not None:
        write_metrics(rows, out, mode)
    return rows


def correct_late_points(spark: SparkSession, root: str, batch: str = APP_HOURLY, out: str | None = None) -> DataFrame:
    """Hourly points whose run missed late events, as stored and as they should be; corrected in ``out`` when given."""
    rows = IG.late_corrections(_events(spark, root), batch)
    if out is not None:
        rows = store_once(rows, "corrections")
        replace_points(rows.withColumnRenamed("correct_value", "metric_value"), out)
    return rows


def ingest_table_health(spark: SparkSession, root: str, batch: str = "table_health", out: str | None = None) -> DataFrame:
    """Age and row count of each event source at every whole hour; stored to ``out`` when given."""
    rows = IG.table_health(_events(spark, root), batch)
    if out is not None:
        rows = store_once(rows, "health")
        write_metrics(rows, out)
    return rows
