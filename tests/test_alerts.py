"""Smoothing, flags and gates on small exact cases."""

import dataclasses
import datetime as dt

from pyspark.sql import functions as F

from vigilo import schemas
from vigilo.config import AlertParams
from vigilo.operators import alerts as A

NOW = dt.datetime(2024, 2, 1)


def _tables(spark, points, scores):
    m = spark.createDataFrame(points, schemas.METRICS)
    s = spark.createDataFrame([(t, n, 1.0 - p, p) for t, n, p in scores], schemas.SCORES)
    return m, s


def test_smoothing_and_threshold(spark):
    # six points, oldest first; point 3 has two stored scores
    ts = [NOW - dt.timedelta(hours=6 - i) for i in range(6)]
    pts = [(t, "b", "m", float(i)) for i, t in enumerate(ts)]
    sc = [(ts[0], "m", 0.25), (ts[1], "m", 0.5), (ts[2], "m", 0.5), (ts[2], "m", 1.0),
          (ts[3], "m", 1.0), (ts[4], "m", 1.0), (ts[5], "m", 0.75)]
    m, s = _tables(spark, pts, sc)
    p = AlertParams(smooth_n=3, threshold=0.8125, max_n=6, days=7, last_n=1, max_age_h=24, min_obs=1)
    rows = A.alert_history(m, s, "b", p, NOW).orderBy("metric_timestamp").collect()
    assert [r["prob_anomaly_smooth"] for r in rows] == [0.25, 0.375, 0.5, 0.625, 0.8125, 0.875]
    assert [r["alert_status"] for r in rows] == [0, 0, 0, 0, 1, 1]
    cut = A.alert_history(m, s, "b", dataclasses.replace(p, max_n=2), NOW).collect()
    assert sorted(r["prob_anomaly_smooth"] for r in cut) == [0.8125, 0.875]


def test_tied_timestamps_share_rank(spark):
    t = [NOW - dt.timedelta(hours=h) for h in (5, 4, 3, 3, 2, 1)]
    vals = [1, 2, 4, 8, 16, 32]
    pts = [(ti, "b", "m", float(i)) for i, ti in enumerate(t)]
    m = spark.createDataFrame([(ti, "b", "m", float(i), float(v)) for i, (ti, v) in enumerate(zip(t, vals))],
                              "metric_timestamp timestamp, metric_batch_name string, metric_name string, "
                              "metric_value double, prob_anomaly double")
    out = A.smooth_scores(m, 3).orderBy("metric_value").collect()
    assert [r["metric_recency_rank"] for r in out] == [6, 5, 3, 3, 2, 1]
    assert [r["prob_anomaly_smooth"] for r in out] == [1, 1.5, 3.75, 3.75, 7.5, 15]
    assert len(pts) == 6


def test_long_history_is_smoothed_like_a_short_one(spark):
    # ties, repeats, a null name, and blocks shorter than a frame
    rows = [(NOW - dt.timedelta(minutes=17 * (i // 2 if i % 5 else i)), "b", name, float(i), i % 8 / 8)
            for i in range(60) for name in ("m", "n", None) if name != "n" or i < 3]
    df = spark.createDataFrame(rows + rows[:4], "metric_timestamp timestamp, metric_batch_name string, metric_name string, "
                                                "metric_value double, prob_anomaly double")
    want = A.smooth_scores(df, 3)
    for block_ranks in (2, 7, 10_000):
        got = A.smooth_long_scores(df, 3, block_ranks=block_ranks).select(want.columns)
        assert got.count() == len(rows) + 4
        assert got.exceptAll(want).isEmpty()


def _gate_case(spark, n_points, flagged_ranks, age, max_n=72, debug=False):
    newest = NOW - age
    ts = [newest - dt.timedelta(hours=i) for i in range(n_points)]
    pts = [(t, "b", "m", 1.0) for t in ts]
    sc = [(t, "m", 1.0 if (i + 1) in flagged_ranks else 0.0) for i, t in enumerate(ts)]
    m, s = _tables(spark, pts, sc)
    p = AlertParams(smooth_n=0, threshold=0.9, max_n=max_n, days=30, last_n=1, max_age_h=24, min_obs=14,
                    debug=debug)
    return A.alert(m, s, "b", p, NOW).count()


def test_gates(spark):
    assert _gate_case(spark, 14, {1}, dt.timedelta(0)) == 14
    assert _gate_case(spark, 13, {1}, dt.timedelta(0)) == 0
    assert _gate_case(spark, 14, {2}, dt.timedelta(0)) == 0
    assert _gate_case(spark, 14, {1}, dt.timedelta(hours=24, minutes=59)) == 14
    assert _gate_case(spark, 14, {1}, dt.timedelta(hours=25)) == 0
    assert _gate_case(spark, 20, {1}, dt.timedelta(0), max_n=10) == 0
    assert _gate_case(spark, 13, set(), dt.timedelta(0), debug=True) == 0


def test_nan_score_never_flags(spark):
    df = spark.createDataFrame([(float("nan"),), (0.95,)], "s double")
    got = [r[0] for r in df.select(A.flag(F.col("s"), 0.9)).collect()]
    assert got == [0, 1]
