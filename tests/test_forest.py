"""Isolation forest kernel and the per-metric Spark operators built on it."""

import datetime as dt
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigilo.config import ModelParams
from vigilo.operators import models as MD


def _data(n=300, f=6, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(n, f))


def _vectors(spark, metrics=("a", "b", "c"), n=60):
    rng = np.random.default_rng(5)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for m in metrics:
        for i in range(n):
            rows.append((m, "bt", t0 + dt.timedelta(hours=i), float(i), [float(x) for x in rng.normal(size=3)]))
    return spark.createDataFrame(rows, "metric_name string, metric_batch_name string, metric_timestamp timestamp, "
                                       "metric_value double, features array<double>")


def test_spark_fit_and_score_independent_of_partitioning(spark):
    v = _vectors(spark)
    params = ModelParams(n_estimators=20, seed=9)
    fitted = MD.fit_forests(v, ["x", "y", "z"], params, dt.datetime(2024, 2, 1))
    s1 = {(r[0], r[1]): r[3] for r in MD.score_forests(v, fitted).collect()}
    v2 = v.repartition(7).orderBy(F.rand(1))
    fitted2 = MD.fit_forests(v2, ["x", "y", "z"], params, dt.datetime(2024, 2, 1))
    s2 = {(r[0], r[1]): r[3] for r in MD.score_forests(v2, fitted2, chunk_rows=7).collect()}
    assert s1 == s2 and len(s1) == 180
    assert all(0 <= p <= 1 for p in s1.values())


def test_unbounded_sampled_fit_matches_full_fit(spark):
    v = _vectors(spark, metrics=("a",), n=80)
    params = ModelParams(n_estimators=15, max_samples=16, seed=4)
    full = MD.fit_forests(v, ["x", "y", "z"], params, dt.datetime(2024, 2, 1), bounded=True)
    sampled = MD.fit_forests(v, ["x", "y", "z"], params, dt.datetime(2024, 2, 1), chunk_rows=9)
    a = sorted(r[3] for r in MD.score_forests(v, full).collect())
    b = sorted(r[3] for r in MD.score_forests(v, sampled).collect())
    assert np.allclose(a, b)


def test_missing_model_fails_or_skips(spark):
    v = _vectors(spark)
    fitted = MD.fit_forests(v.where("metric_name != 'c'"), ["x", "y", "z"], ModelParams(n_estimators=5),
                            dt.datetime(2024, 2, 1))
    with pytest.raises(RuntimeError, match="no model"):
        MD.score_forests(v, fitted, "error")
    assert {r[1] for r in MD.score_forests(v, fitted, "skip").collect()} == {"a", "b"}


def test_feature_name_mismatch_fails(spark):
    v = _vectors(spark, metrics=("a",))
    fitted = MD.fit_forests(v, ["x", "y", "z"], ModelParams(n_estimators=5), dt.datetime(2024, 2, 1))
    with pytest.raises(Exception, match="differ"):
        MD.score_forests(v, fitted, expected_cols=["x", "y", "w"]).collect()


def test_unknown_model_type_rejected():
    with pytest.raises(ValueError):
        MD.check_model_type("kmeans")
