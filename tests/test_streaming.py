"""The ingest stream equals the batch counts for closed windows, and a restart adds nothing."""

import datetime as dt
import os

from pyspark.sql import functions as F

from vigilo.streaming import jobs as S


def test_stream_ingest_closed_windows_and_restart(spark, scratch_dir):
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(300):
        ev = t0 + dt.timedelta(minutes=7 * i)
        rows.append((i, ev, ev + dt.timedelta(seconds=5), "click" if i % 3 else "view"))
    rows.append((5, t0 + dt.timedelta(minutes=35), t0 + dt.timedelta(minutes=36), "view"))  # a repeated delivery
    events_dir = os.path.join(scratch_dir, "events")
    spark.createDataFrame(rows, "event_id long, event_ts timestamp, received_at timestamp, event_name string") \
        .repartition(4).write.parquet(events_dir)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    S.stream_ingest(spark, events_dir, out, ck)
    first = spark.read.parquet(out)
    n_first = first.count()
    S.stream_ingest(spark, events_dir, out, ck)
    again = spark.read.parquet(out)
    assert again.count() == n_first > 0
    batch = (spark.read.parquet(events_dir).dropDuplicates(["event_id"])
             .groupBy(F.date_trunc("hour", "event_ts").alias("h"), "event_name").count()
             .select((F.col("h") + F.expr("INTERVAL 1 HOUR")).alias("metric_timestamp"),
                     F.concat("event_name", F.lit("_count_last1h")).alias("metric_name"),
                     F.col("count").cast("double").alias("metric_value")))
    got = {(r[0], r[1]): r[2] for r in first.select("metric_timestamp", "metric_name", "metric_value").collect()}
    exp = {(r[0], r[1]): r[2] for r in batch.collect()}
    assert got and all(exp[k] == v for k, v in got.items())
    newest = max(r[1] for r in rows)
    closed = {k: v for k, v in exp.items() if k[0] <= newest - dt.timedelta(minutes=5)}
    assert set(closed) <= set(got)


def test_many_triggers_in_order_of_arrival_give_the_windows_of_one(spark, scratch_dir):
    """Made-up events in shuffled files; one arrives twice, one days late."""
    t0, minute = dt.datetime(2024, 1, 1), dt.timedelta(minutes=1)
    rows = [(i, t0 + 11 * i * minute, t0 + (11 * i + 1) * minute, "click" if i % 3 else "view") for i in range(400)]
    rows += [(5, rows[5][1], rows[5][2] + minute, rows[5][3]), (999, t0, t0 + 3000 * minute, "late")]
    events = spark.createDataFrame(rows, "event_id long, event_ts timestamp, received_at timestamp, event_name string").repartition(5)
    found = []
    for name, every in ("one", 4000 * minute), ("many", 500 * minute):
        folder = os.path.join(scratch_dir, name)
        S.replay_ingest(spark, events, f"{folder}/landing", f"{folder}/out", f"{folder}/checkpoint", every * 2)
        points = spark.read.parquet(f"{folder}/out").where("metric_name != 'late_count_last1h'")
        found.append(sorted(tuple(r) for r in points.select("metric_timestamp", "metric_name", "metric_value").collect()))
    expected = {}
    for _, at, _, name in rows[:400]:
        key = at.replace(minute=0) + 60 * minute, f"{name}_count_last1h"
        expected[key] = expected.get(key, 0) + 1
    closed = sorted((*k, float(n)) for k, n in expected.items() if k[0] <= rows[399][1] - 5 * minute)
    assert found[0] == found[1] == closed
