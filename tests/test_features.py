"""Feature rows: small exact cases, tie handling and the exact newest-N cut."""

import datetime as dt

from pyspark.sql import functions as F

from vigilo.config import FeatureParams
from vigilo.operators import features as FT
from vigilo import schemas


def _metrics(spark, rows, batch="b"):
    return spark.createDataFrame([(t, batch, n, float(v)) for t, n, v in rows], schemas.METRICS)


def test_lag_differences_exact_case(spark):
    # one metric, hourly from Friday 2024-01-05 21:00, values 10, 12, 15, 11, 20, 20
    start = dt.datetime(2024, 1, 5, 21)
    vals = [10, 12, 15, 11, 20, 20]
    m = _metrics(spark, [(start + dt.timedelta(hours=i), "m", v) for i, v in enumerate(vals)])
    p = FeatureParams(n_lags=2, max_n=None, days=30, max_age_h=72)
    f = FT.build_features(m, "b", p, as_of=dt.datetime(2024, 1, 6, 2)).orderBy("metric_timestamp").collect()
    assert [r["metric_value"] for r in f] == [11, 20, 20]
    assert [(r["x_metric_value_lag0_diff"], r["x_metric_value_lag1_diff"], r["x_metric_value_lag2_diff"])
            for r in f] == [(-4, 3, 2), (9, -4, 3), (0, 9, -4)]
    for r in f:
        # Saturday: every day flag 0, not a weekday, before noon
        assert all(r[f"x_dayofweek_is_{d}"] == 0 for d in range(7))
        assert r["x_is_weekday"] == 0 and r["x_is_am"] == 1
    one = FT.build_features(m, "b", FeatureParams(n_lags=2, max_n=1, days=30, max_age_h=72),
                            as_of=dt.datetime(2024, 1, 6, 2)).collect()
    assert len(one) == 1 and one[0]["x_metric_value_lag0_diff"] == 0


def test_calendar_columns(spark):
    # 2024-01-07 is a Sunday (Spark day 1), 2024-01-08 a Monday (day 2)
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 13),), (dt.datetime(2024, 1, 8, 0),)], "metric_timestamp timestamp")
    rows = {r["metric_timestamp"].day: r for r in FT.calendar_features(df).collect()}
    assert rows[7]["x_dayofweek_is_1"] == 1 and rows[7]["x_is_weekday"] == 0 and rows[7]["x_is_am"] == 0
    assert rows[7]["x_hour_is_13"] == 1 and rows[7]["x_hour_of_day"] == 13
    assert rows[8]["x_dayofweek_is_2"] == 1 and rows[8]["x_is_weekday"] == 1 and rows[8]["x_is_am"] == 1
    assert all(r["x_dayofweek_is_0"] == 0 for r in rows.values())


def test_newest_n_cut_is_exact_with_ties(spark):
    # heavy ties at the cut and before it, repeated rows and a NaN value
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(40):
        t = base + dt.timedelta(hours=i // 3)
        rows.append((t, "m", float(i % 5)))
    rows += [(base + dt.timedelta(hours=13), "m", 7.0)] * 4 + [(base + dt.timedelta(hours=12), "m", float("nan"))]
    rows += [(base + dt.timedelta(hours=i), "other", float(i)) for i in range(20)]
    m = _metrics(spark, rows)
    p = FeatureParams(n_lags=2, max_n=5, days=30, max_age_h=1000)
    got = FT.build_features(m, "b", p, as_of=base + dt.timedelta(days=1))
    # the same computation without the newest-N pre-cut, filtered afterwards
    full = FT.build_features(m, "b", FeatureParams(n_lags=2, max_n=None, days=30, max_age_h=1000),
                             as_of=base + dt.timedelta(days=1))
    ranked = FT.recency_rank(full).where(F.col("metric_recency_rank") <= 5).drop("metric_recency_rank")

    def key(df):
        return sorted(tuple("nan" if isinstance(x, float) and x != x else x for x in r) for r in df.collect())

    assert key(got) == key(ranked)
    assert got.count() > 0


def test_chunked_lags_equal_whole_series_window(spark):
    import random
    rnd = random.Random(11)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for name in ("hot", "cold", None):
        n = 400 if name == "hot" else 25
        for i in range(n):
            t = base + dt.timedelta(minutes=rnd.choice([0, 0, 1, 7, 59, 61, 180]) + 5 * (i // 3))
            v = rnd.choice([1.0, 2.0, 2.0, float(i), float("nan")])
            rows.append((t, "b", name, v))
    rows += rows[:10]  # exact repeats
    m = spark.createDataFrame(rows, schemas.METRICS)
    got = FT.chunked_lags(m, 2, chunk_seconds=900)
    exp = FT.value_lags(m, 2)
    cols = ["metric_name", "metric_timestamp", "metric_value"] + [f"x_metric_value_lag{k}" for k in range(4)]

    def key(df):
        return sorted((tuple("nan" if isinstance(x, float) and x != x else x for x in r)
                       for r in df.select(*cols).collect()), key=repr)

    assert key(got) == key(exp)


def test_unlimited_path_gives_the_same_feature_rows(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [(base + dt.timedelta(minutes=3 * i), "b", "m", float(i % 11)) for i in range(300)]
    rows += [(base + dt.timedelta(hours=i), "b", "n", float(i)) for i in range(12)]
    m = spark.createDataFrame(rows, schemas.METRICS)
    p = FeatureParams(n_lags=2, max_n=None, days=30, max_age_h=1000)
    as_of = base + dt.timedelta(days=1)
    short = FT.build_features(m, "b", FeatureParams(n_lags=2, max_n=1000, days=30, max_age_h=1000), as_of)
    chunked = FT.build_features(m, "b", p, as_of)
    assert sorted(map(tuple, short.collect())) == sorted(map(tuple, chunked.collect()))
    assert short.count() == 300 - 3 + 12 - 3


def test_finite_vectors_are_told_by_the_lags_of_their_batch(spark):
    start, nan = dt.datetime(2024, 1, 5, 21), float("nan")
    values = [1, 2, nan, 4, 5, 6, 7, 8, 9, 10]
    rows = [(start + dt.timedelta(hours=i), batch, f"m_{batch}", float(v)) for batch in ("short", "long") for i, v in enumerate(values)]
    params = {"short": FeatureParams(n_lags=1, max_n=50, days=30, max_age_h=72),
              "long": FeatureParams(n_lags=3, max_n=50, days=30, max_age_h=72, hour_of_day=False, is_am=False, is_weekday=False)}
    found = FT.feature_vectors_by_batch(spark.createDataFrame(rows, schemas.METRICS), params, dt.datetime(2024, 1, 6, 7), finite=True)
    kept = {b: sorted(r["metric_value"] for r in found.where(F.col("metric_batch_name") == b).collect()) for b in params}
    assert kept == {"short": [6, 7, 8, 9, 10], "long": [8, 9, 10]}


def test_calendar_vector_holds_the_calendar_columns(spark):
    hours = spark.range(24 * 7).select((F.lit(dt.datetime(2024, 1, 7)) + F.make_dt_interval(hours="id")).alias("metric_timestamp"))
    for switches in ((True, True, True), (False, True, False), (False, False, False)):
        rows = FT.calendar_features(hours, *switches).withColumn("packed", FT.calendar_vector(F.col("metric_timestamp"), *switches)).collect()
        assert len(rows) == 168 and all(r["packed"] == [r[c] for c in FT.calendar_names(*switches)] for r in rows)
