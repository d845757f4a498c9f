"""Replays and comparisons against single runs, loops over days and direct computations."""

import datetime as dt
import random

import numpy as np
import pytest
from vigilo import schemas
from vigilo.config import ModelParams, resolve_batch_params
from vigilo.operators import alerts as A
from vigilo.operators import models as MD

HOUR = dt.timedelta(hours=1)


def test_unknown_model_parameters_are_rejected(spark):
    with pytest.raises(ValueError, match="max_depth"):
        ModelParams.of({"n_estimators": 5, "max_depth": 3})
    config = spark.sql("select 'b' as metric_batch_name, named_struct('contamination', 0.1D, 'max_depth', 3) as model_params")
    with pytest.raises(ValueError, match="max_depth"):
        resolve_batch_params(config)


def test_a_repeated_training_run_replaces_the_model(spark, scratch_dir):
    from vigilo.sources.sinks import write_models
    t, path = dt.datetime(2026, 12, 1), f"{scratch_dir}/models"
    for content in (b"first", b"second", b"third"):
        write_models(spark.createDataFrame([("m", "b", "iforest", t, 3, ["x"], content, 0.1)], schemas.MODELS), path)
    assert [r["model"] for r in MD.latest_models(spark.read.parquet(path)).collect()] == [b"third"]


def test_replayed_runs_hold_only_the_points_they_judge(spark, monkeypatch):
    last, held, judge = dt.datetime(2026, 12, 1), [], A._judge_by_batch
    monkeypatch.setattr(A, "_judge_by_batch", lambda scored, *rest: held.append(scored) or judge(scored, *rest))
    times = [last - dt.timedelta(hours=h) for h in range(40)]
    # the newest two values are no numbers, so the last run reports the point before them
    points = [(t, "b", "m", float("nan") if h < 2 else 1.0) for h, t in enumerate(times)]
    metrics, scores = spark.createDataFrame(points, schemas.METRICS), spark.createDataFrame([(t, "m", 0.1, 0.9) for t in times], schemas.SCORES)
    for min_obs, runs in ((14, 6), (37, 4), (41, 0)):
        p = A.AlertParams(smooth_n=3, threshold=0.8, max_n=72, days=7, last_n=1, max_age_h=48, min_obs=min_obs)
        found = A.replay_runs(metrics, scores, {"b": p}, last - dt.timedelta(hours=5), last).collect()
        assert len(found) == runs
        assert all(r["newest_ts"] == min(r["run_ts"], times[2]) and r["smooth"] == pytest.approx(0.9) for r in found)
    assert max(r["count"] for r in held[0].groupBy("run_ts").count().collect()) == 6  # four clean points and two others


def test_replayed_runs_with_the_same_points_are_judged_once(spark, monkeypatch):
    judged, judge = [], A._judge_by_batch

    def watch(scored, *args):
        judged.append(scored.count())
        return judge(scored, *args)

    monkeypatch.setattr(A, "_judge_by_batch", watch)
    last = dt.datetime(2026, 12, 1)
    p = A.AlertParams(smooth_n=1, threshold=0.8, max_n=5, days=7, last_n=1, max_age_h=20, min_obs=2)
    days = [last - dt.timedelta(days=d) for d in range(6)]
    metrics = spark.createDataFrame([(t, "b", "m", 1.0) for t in days], schemas.METRICS)
    scores = spark.createDataFrame([(t, "m", 0.0, 1.0) for t in days], schemas.SCORES)
    found = A.replay_runs(metrics, scores, {"b": p}, last - dt.timedelta(hours=47), last).collect()
    # the runs of each day see the same points, but fire only while the newest is fresh
    assert judged[0] <= 3 * 3
    assert sorted(r["run_ts"] for r in found) == [last - h * HOUR for h in range(47, -1, -1) if (48 - h) % 24 <= 20]
