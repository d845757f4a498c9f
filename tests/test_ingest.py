"""Ingest: value conforming, amounts, ratios and late deliveries (against a brute-force scan)."""

import datetime as dt
import random

from pyspark.sql import functions as F

from vigilo.functions.columns import conform_value, parse_amount
from vigilo.operators import ingest as IG


def test_conform_value(spark):
    df = spark.createDataFrame([("12.5",), ("abc",), (None,), ("NaN",)], "v string")
    got = [r[0] for r in df.select(conform_value(F.col("v"))).collect()]
    assert got[:3] == [12.5, 0.0, 0.0] and got[3] != got[3]


def test_parse_amount(spark):
    texts = ["12.50", " 12.5 ", "12,50", "1.250e+01", "n/a", "NaN", "", None, "-4.99", "Infinity", "1e400", "+.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_amount(F.col("t"))).collect()]
    assert got == [12.5, 12.5, 0.0, 12.5, 0.0, 0.0, 0.0, 0.0, -4.99, 0.0, 0.0, 0.5]


def test_ratio_zero_and_one_sided(spark):
    t1, t2, t3 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))
    num = spark.createDataFrame([(t1, 5.0), (t2, 4.0), (t3, 1.0)], "metric_timestamp timestamp, metric_value double")
    den = spark.createDataFrame([(t1, 0.0), (t2, 2.0)], "metric_timestamp timestamp, metric_value double")
    out = IG.conform_batch(IG.ratio_metric(num, den, "r"), "b")
    got = {r["metric_timestamp"]: r["metric_value"] for r in out.collect()}
    assert got == {t1: 0.0, t2: 2.0}


def _events(spark, n=400, seed=3):
    rnd = random.Random(seed)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        recv = t0 + dt.timedelta(seconds=rnd.randint(0, 20000))
        lag = rnd.choice([0, 1, 30, 200, 400, 3600]) if rnd.random() < 0.3 else rnd.randint(0, 5)
        ev = recv - dt.timedelta(seconds=lag) + dt.timedelta(seconds=rnd.choice([0, 0, 0, 90]))
        rows.append((i % 350, ev, recv))
    return rows


def test_late_deliveries_match_brute_force(spark):
    rows = _events(spark)
    df = spark.createDataFrame(rows, "event_id long, event_ts timestamp, received_at timestamp")
    got = sorted(tuple(r) for r in IG.late_deliveries(df, 300).collect())
    assert got == sorted(tuple(r) for r in IG.late_deliveries(df, 300, bucket_seconds=700).collect())
    exp = []
    for e, ev, recv in rows:
        earlier = [x[1] for x in rows if x[2] < recv]
        if earlier:
            seen = max(earlier)
            if ev < seen - dt.timedelta(seconds=300):
                exp.append((e, ev, recv, int((seen - ev).total_seconds())))
    assert got == sorted(exp) and len(exp) > 0


def test_deduplicate_events_keeps_first_delivery(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(1, t, t + dt.timedelta(minutes=5), "x"), (1, t, t + dt.timedelta(minutes=1), "x"),
                                (2, t, t, "y")], "event_id long, event_ts timestamp, received_at timestamp, source string")
    got = sorted((r[0], r[2]) for r in IG.deduplicate_events(df).collect())
    assert got == [(1, t + dt.timedelta(minutes=1)), (2, t)]
