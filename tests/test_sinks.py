"""Writes to the metric, score and model tables round-trip."""

import datetime as dt
import os

import pytest

from vigilo import schemas
from vigilo.sources import sinks
from vigilo.sources.tables import scan_metrics

T0 = dt.datetime(2024, 1, 1)


def _metrics(spark, n=30):
    rows = [(T0 + dt.timedelta(hours=i), "b", "m", float(i % 7)) for i in range(n)]
    return spark.createDataFrame(rows, schemas.METRICS)


def test_write_metrics_modes(spark, scratch_dir):
    path = os.path.join(scratch_dir, "metrics")
    m = _metrics(spark)
    sinks.write_metrics(m, path)
    sinks.write_metrics(m, path)
    assert spark.read.parquet(path).count() == 60
    sinks.write_metrics(m, path, "truncate")
    back = spark.read.parquet(path)
    assert back.count() == 30 and "metric_date" in back.columns
    with pytest.raises(RuntimeError):
        sinks.write_metrics(m, path, "write_if_empty")
    fresh = os.path.join(scratch_dir, "fresh")
    sinks.write_metrics(m, fresh, "write_if_empty")
    assert spark.read.parquet(fresh).count() == 30
    # a lookback on the partitioned table prunes by day and keeps the same rows
    got = scan_metrics(back, "b", T0 + dt.timedelta(days=1), 1).count()
    assert got == scan_metrics(m, "b", T0 + dt.timedelta(days=1), 1).count()


def test_write_scores_refuses_nulls(spark, scratch_dir):
    ok = spark.createDataFrame([(T0, "m", 0.4, 0.6)], schemas.SCORES)
    bad = spark.createDataFrame([(T0, "m", None, 0.6)], schemas.SCORES)
    sinks.write_scores(ok, os.path.join(scratch_dir, "s"))
    with pytest.raises(Exception):
        sinks.write_scores(bad, os.path.join(scratch_dir, "s2"))
