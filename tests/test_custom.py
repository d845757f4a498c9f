"""Metric, feature and alert queries that users write themselves, and hourly metrics of a few events."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from vigilo.config import ModelParams
from vigilo.operators import ingest as IG
from vigilo.plans import custom

START = dt.datetime(2026, 11, 1)


def test_metric_query_as_text_and_as_table(spark, scratch_dir):
    spark.createDataFrame([("a", 2.0), ("b", 5.0)], "k string, v double").write.parquet(f"{scratch_dir}/things.parquet")
    ts, out = dt.datetime(2026, 1, 2, 3), f"{scratch_dir}/metrics"
    text = "SELECT k AS metric_name, v + hour(:ts) AS metric_value FROM {things}"
    custom.ingest_custom_metrics(spark, scratch_dir, text, "mine", ts, out)
    table = spark.createDataFrame([("c", "x", None), ("d", "1.5", START)],
                                  "metric_name string, metric_value string, metric_timestamp timestamp")
    custom.ingest_custom_metrics(spark, scratch_dir, table, "mine", ts, out)
    time = F.date_format("metric_timestamp", "yyyy-MM-dd HH")
    got = {tuple(r) for r in spark.read.parquet(out).select("metric_name", "metric_value", "metric_batch_name", time).collect()}
    assert got == {("a", 5.0, "mine", "2026-01-02 03"), ("b", 8.0, "mine", "2026-01-02 03"),
                   ("c", 0.0, "mine", "2026-01-02 03"), ("d", 1.5, "mine", "2026-11-01 00")}


def test_feature_query_compares_with_day_and_week_before(spark, scratch_dir):
    points = [("web_hourly", "m", START + dt.timedelta(hours=h), float(h * h % 101)) for h in range(24 * 30)]
    points += [("web_hourly", "m", START, float("nan")), ("other", "m", START, 1e9), ("web_hourly", None, START, 1.0),
               ("web_hourly", "late", START + dt.timedelta(days=29), 1.0)]
    spark.createDataFrame(points, "metric_batch_name string, metric_name string, metric_timestamp timestamp, metric_value double"
                          ).write.parquet(os.path.join(scratch_dir, "metrics.parquet"))
    out = f"{scratch_dir}/scores"
    got = custom.score_custom_features(spark, scratch_dir, model=ModelParams(n_estimators=5), out=out).collect()
    value = {t: v for b, n, t, v in points[:24 * 30]}
    day, week = dt.timedelta(days=1), dt.timedelta(days=7)
    expected = {(t, v, v - value[t - day], v - value[t - week]) for t, v in value.items() if t >= dt.datetime(2026, 11, 28)}
    assert {(r["metric_timestamp"], r["metric_value"], r["x_day_diff"], r["x_week_diff"]) for r in got} == expected
    assert len(got) == len(expected) == spark.read.parquet(out).count()
    with pytest.raises(ValueError, match="x_"):
        custom.score_custom_features(spark, scratch_dir, "SELECT * FROM {metrics}")


def test_hourly_metrics_count_first_deliveries_and_keep_large_amounts(spark):
    at = START + dt.timedelta(minutes=5)
    later = START + dt.timedelta(hours=1)
    rows = [(1, "purchase", at, at, "1e30"), (1, "purchase", at, later, "7"), (2, "purchase", at, at, "2.50"),
            (3, "pageview", at, at, None), (3, "purchase", at, later, "9"), (4, "purchase", later, later, "0.1")]
    events = spark.createDataFrame(rows, "event_id long, event_name string, event_ts timestamp, received_at timestamp, amount string")
    events = events.withColumn("source", F.lit("web")).withColumn("user_id", F.lit(1).cast("long"))
    got = {(r["metric_timestamp"].hour, r["metric_name"]): r["metric_value"] for r in IG.hourly_batch(events).collect()}
    assert got == {(1, "purchase_count_last1h"): 2.0, (1, "pageview_count_last1h"): 1.0, (1, "purchase_amount_last1h"): 1e30,
                   (1, "purchase_per_pageview_last1h"): 2.0, (2, "purchase_count_last1h"): 1.0, (2, "purchase_amount_last1h"): 0.1}
