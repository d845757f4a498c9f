"""Related metrics against a direct computation, and corrections of stored points."""

import datetime as dt
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from conftest import data_dir
from vigilo.plans import ingest
from vigilo.sources.sinks import replace_points, write_metrics


def test_corrections_replace_stored_points_once(spark, scratch_dir):
    root, path = data_dir("sf0.001"), f"{scratch_dir}/metrics"
    truth = ingest.ingest_metric_batch(spark, root)
    wrong = ingest.correct_late_points(spark, root)
    key = ["metric_timestamp", "metric_batch_name", "metric_name"]
    stored = wrong.where("stored_value is not null").withColumn("metric_value", F.col("stored_value")).select(*truth.columns)
    other = truth.limit(5).withColumn("metric_batch_name", F.lit("other"))
    # as hourly runs left it, one run having been repeated
    write_metrics(truth.join(wrong, key, "left_anti").unionByName(stored).unionByName(stored.limit(3)).unionByName(other.unionByName(other)), path)
    ingest.correct_late_points(spark, root, out=path)

    content = lambda: Counter(tuple(r) for r in spark.read.parquet(path).select(*truth.columns).collect())
    files = lambda: {r[0] for r in spark.read.parquet(path).select(F.input_file_name()).distinct().collect()}
    assert content() == Counter(tuple(r) for r in truth.unionByName(other).unionByName(other).collect())
    before = files()
    ingest.correct_late_points(spark, root, out=path)
    assert files() == before


def test_points_go_into_an_empty_table(spark, scratch_dir):
    points = spark.createDataFrame([(dt.datetime(2024, 1, 1), "b", "m", 1.5)],
                                   "metric_timestamp timestamp, metric_batch_name string, metric_name string, metric_value double")
    replace_points(points, f"{scratch_dir}/new")
    assert spark.read.parquet(f"{scratch_dir}/new").count() == 1
