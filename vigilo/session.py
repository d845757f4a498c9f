"""Spark session helpers.

Jobs never create sessions themselves; callers pass one in. ``build_session``
is a convenience for command-line use and tests. ``checkpoint_dir`` reads the
cluster's shared checkpoint folder from the session.
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock (hours and weekdays of metric
# timestamps are UTC by definition), adaptive query execution, and a per-group
# limit threshold high enough that newest-N cuts of up to 100k ranks still run
# before the shuffle.
REQUIRED_CONF = {
    "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # per-metric windows and model fits are CPU-heavy per byte: keep adaptive
    # coalescing from merging a small input into one or two tasks
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128KB",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "vigilo", extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(REQUIRED_CONF)
    conf.update({
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "16g",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    })
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; hours and weekdays depend on it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def apply_job_settings(spark: SparkSession) -> None:
    """Apply the runtime settings jobs rely on to a session built elsewhere."""
    for key in ("spark.sql.session.timeZone", "spark.sql.optimizer.windowGroupLimitThreshold",
                "spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled",
                "spark.sql.adaptive.coalescePartitions.minPartitionSize"):
        spark.conf.set(key, REQUIRED_CONF[key])


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder for tables and state that several steps share.

    It comes from ``spark.checkpoint.dir`` or the context's checkpoint folder
    and must be storage that all executors reach. Only a local session, whose
    tasks run in one process, gets a temporary folder when none is set.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not current:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="vigilo-")
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")
