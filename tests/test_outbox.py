"""Writes that jobs promise: every message before failing on alert, and the in-place dedup rewrite."""

import os

import pytest

from conftest import data_dir
from vigilo.plans import inventory


def test_rewrite_deduplicated_in_place(spark, scratch_dir):
    source = spark.read.parquet(os.path.join(data_dir("odd"), "metrics.parquet"))
    path = os.path.join(scratch_dir, "metrics")
    source.write.parquet(path)
    distinct = source.distinct().count()
    assert source.count() > distinct
    inventory.rewrite_deduplicated(spark, path, os.path.join(scratch_dir, "staging"))
    back = spark.read.parquet(path)
    assert "metric_date" in back.columns
    cols = ["metric_timestamp", "metric_batch_name", "metric_name", "metric_value"]
    assert back.count() == distinct == back.select(*cols).distinct().count()
