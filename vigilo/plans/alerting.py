"""Alert jobs: scored history, smoothing, flags, gates and the reports built on them.

Every job reads the ``metrics`` and ``metrics_scored`` tables of a store
folder ``root`` and returns a DataFrame; nothing is collected to the Spark driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilo.config import AlertParams
from vigilo.functions.columns import hours_between, ts_lit
from vigilo.operators import alerts as A
from vigilo.operators.features import trim_to_newest
from vigilo.plans.defaults import REPORT_DAY, REPORT_HOUR, WEB_ALERT, WEB_BATCH
from vigilo.plans.settings import batch_settings
from vigilo.sources.tables import read_table, scan_metrics, since


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "metrics"), read_table(spark, root, "metrics_scored")


def scored_metric_points(spark: SparkSession, root: str, batch: str = WEB_BATCH, days: int = WEB_ALERT.days,
                         as_of: dt.datetime = REPORT_HOUR) -> DataFrame:
    """Recent points of a batch with the mean of their stored scores and the pair count."""
    m, s = _tables(spark, root)
    return A.scored_points(m, s, batch, as_of, days)


def smooth_scores(spark: SparkSession, root: str, batch: str = WEB_BATCH, days: int = WEB_ALERT.days,
                  smooth_n: int = WEB_ALERT.smooth_n, as_of: dt.datetime = REPORT_HOUR) -> DataFrame:
    """Smoothed scores over the whole lookback, no cut."""
    m, s = _tables(spark, root)
    out = A.smooth_long_scores(A.scored_points(m, s, batch, as_of, days), smooth_n)
    return out.select("metric_timestamp", "metric_batch_name", "metric_name", "metric_value",
                      "metric_recency_rank", "prob_anomaly_smooth")


def _history(spark, root, batch, p, as_of, now=None):
    m, s = _tables(spark, root)
    return A.alert_history(m, s, batch, p, as_of, now)


def alert_flags(spark: SparkSession, root: str, batch: str = WEB_BATCH, params: AlertParams | None = None,
                as_of: dt.datetime = REPORT_HOUR) -> DataFrame:
    """Flagged newest ``max_n`` ranks of every scored metric, before any gate."""
    params = params or batch_settings(spark, root, batch).alert
    return _history(spark, root, batch, params, as_of).select(
        "metric_timestamp", "metric_batch_name", "metric_name", "metric_value", "metric_recency_rank",
        "prob_anomaly_smooth", "alert_status")


def any_recent_alert(spark: SparkSession, root: str, batch: str = WEB_BATCH, params: AlertParams | None = None,
                     as_of: dt.datetime = REPORT_HOUR) -> DataFrame:
    """Per metric: 1 when any kept row is flagged."""
    params = params or batch_settings(spark, root, batch).alert
    h = _history(spark, root, batch, params, as_of)
    return h.groupBy("metric_name").agg(F.max("alert_status").alias("has_alert_in_max_n"))


def alert_summary(spark: SparkSession, root: str, batch: str = WEB_BATCH, params: AlertParams | None = None,
                  as_of: dt.datetime = REPORT_HOUR) -> DataFrame:
    """Per metric: a flag among the newest ``last_n`` ranks, and the kept row count."""
    params = params or batch_settings(spark, root, batch).alert
    h = _history(spark, root, batch, params, as_of)
    return h.groupBy("metric_name").agg(
        F.max(F.when(F.col("metric_recency_rank") <= F.lit(params.last_n), F.col("alert_status"))
               .otherwise(F.lit(0))).alias("has_alert_in_window_last_n"),
        F.count(F.lit(1)).alias("metric_name_n_observations"))


def alert_gate_report(spark: SparkSession, root: str, batch: str = WEB_BATCH, params: AlertParams | None = None,
                      as_of: dt.datetime = REPORT_HOUR) -> DataFrame:
    """Per scored metric: each gate's outcome and whether it fires."""
    params = params or batch_settings(spark, root, batch).alert
    h = _history(spark, root, batch, params, as_of)
    g = h.groupBy("metric_name").agg(
        F.max(F.when(F.col("metric_recency_rank") <= F.lit(params.last_n), F.col("alert_status"))
               .otherwise(F.lit(0))).alias("has_alert_in_window_last_n"),
        F.count(F.lit(1)).alias("n_observations"),
        F.max("metric_timestamp").alias("newest_ts"))
    g = g.withColumn("hours_since_update", hours_between(F.col("newest_ts"), ts_lit(as_of)))
    return g.select(
        "metric_name", "has_alert_in_window_last_n", "n_observations", "hours_since_update",
        (F.col("hours_since_update") <= F.lit(params.max_age_h)).alias("is_fresh"),
        (F.col("n_observations") >= F.lit(params.min_obs)).alias("enough_points"),
        ((F.col("has_alert_in_window_last_n") == 1) & (F.col("hours_since_update") <= F.lit(params.max_age_h))
         & (F.col("n_observations") >= F.lit(params.min_obs))).alias("fires"))


def alert_metrics(spark: SparkSession, root: str, batch: str = WEB_BATCH, params: AlertParams | None = None,
                  as_of: dt.datetime = REPORT_HOUR, now: dt.datetime | None = None) -> DataFrame:
    """Scored history of every metric of ``batch`` that fires now, by name then time."""
    params = params or batch_settings(spark, root, batch).alert
    m, s = _tables(spark, root)
    return A.alert(m, s, batch, params, as_of, now)


def firing_rows(spark: SparkSession, root: str, batch: str = WEB_BATCH, params: AlertParams | None = None,
                as_of: dt.datetime = REPORT_HOUR, now: dt.datetime | None = None) -> DataFrame:
    """The rows ``alert_metrics`` returns, without the final sort (for further per-metric work)."""
    params = params or batch_settings(spark, root, batch).alert
    m, s = _tables(spark, root)
    return A.alert(m, s, batch, params, as_of, now, order=False)


def alert_offsets(spark: SparkSession, root: str, batch: str = WEB_BATCH, params: AlertParams | None = None,
                  as_of: dt.datetime = REPORT_HOUR) -> DataFrame:
    """Alert rows numbered from the newest: 0, -1, -2, ..."""
    params = params or batch_settings(spark, root, batch).alert
    rows = firing_rows(spark, root, batch, params, as_of)
    return offsets(rows).select("metric_timestamp", "metric_batch_name", "metric_name", "metric_value", "offset")


def offsets(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy("metric_name").orderBy(F.col("metric_timestamp").desc(), F.col("metric_value").desc())
    return rows.withColumn("offset", (F.lit(1) - F.row_number().over(w)).cast("int"))


def verdict(rows: DataFrame) -> DataFrame:
    agg = rows.agg(F.count_distinct("metric_name").alias("n_firing"))
    return agg.select(F.col("n_firing").cast("bigint").alias("n_firing"),
                      F.when(F.col("n_firing") > 0, F.lit("alert")).otherwise(F.lit("ok")).alias("verdict"))


def score_coverage(spark: SparkSession, root: str, batch: str = WEB_BATCH, days: int = WEB_ALERT.days,
                   as_of: dt.datetime = REPORT_HOUR) -> DataFrame:
    """Per metric: distinct recent timestamps, how many carry a score, and the matching score rows."""
    m, s = _tables(spark, root)
    start = as_of - dt.timedelta(days=days)
    pts = (scan_metrics(m, batch, as_of, days).where(F.col("metric_name").isNotNull())
           .select("metric_name", "metric_timestamp").distinct())
    sc = (since(s, start).groupBy("metric_name", "metric_timestamp")
          .agg(F.count(F.lit(1)).alias("n_rows")))
    j = pts.join(sc, ["metric_name", "metric_timestamp"], "left")
    out = j.groupBy("metric_name").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count("n_rows").alias("n_scored"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_score_rows"))
    return out.withColumn("coverage", F.col("n_scored") / F.col("n_points"))


def orphan_scores(spark: SparkSession, root: str) -> DataFrame:
    """Stored scores whose metric point does not exist in any batch."""
    m, s = _tables(spark, root)
    keys = m.select("metric_name", "metric_timestamp").where(F.col("metric_name").isNotNull())
    return s.join(keys, ["metric_name", "metric_timestamp"], "left_anti").select(
        "metric_timestamp", "metric_name", "prob_normal", "prob_anomaly")


def threshold_sweep(spark: SparkSession, root: str, batch: str = WEB_BATCH, params: AlertParams | None = None,
                    thresholds: tuple[float, ...] = (0.5, 0.6, 0.7, 0.8, 0.9, 1.0),
                    as_of: dt.datetime = REPORT_HOUR) -> DataFrame:
    """Firing metrics and flagged alert rows at each candidate threshold.

    Smoothing and ranks do not depend on the threshold, so they are computed
    once; each smoothed row then fans out to the candidate thresholds.
    """
    params = params or batch_settings(spark, root, batch).alert
    m, s = _tables(spark, root)
    p = params
    scored = trim_to_newest(A.scored_points(m, s, batch, as_of, p.days), p.max_n + p.smooth_n)
    smoothed = A.smooth_scores(scored, p.smooth_n).where(F.col("metric_recency_rank") <= F.lit(p.max_n))
    candidates = F.array(*[F.lit(float(t)) for t in thresholds])
    x = smoothed.withColumn("threshold", F.explode(candidates))
    x = x.withColumn("alert_status", A.flag(F.col("prob_anomaly_smooth"), F.col("threshold"), p.debug))
    keys = ("threshold", "metric_name")
    x = x.select("*", *A.summary_cols(p.last_n, keys))
    x = x.withColumn("hours_since_update", hours_between(F.col("metric_newest_ts"), ts_lit(as_of)))
    x = A.clean_alert_rows(x.where(A.gate(p.max_age_h, p.min_obs)))
    agg = x.groupBy("threshold").agg(F.count_distinct("metric_name").alias("n_firing"),
                                     F.sum("alert_status").cast("bigint").alias("n_flagged"))
    thr = spark.range(1).select(F.explode(candidates).alias("threshold"))
    return thr.join(F.broadcast(agg), "threshold", "left").select(
        "threshold", F.coalesce("n_firing", F.lit(0)).cast("bigint").alias("n_firing"),
        F.coalesce("n_flagged", F.lit(0)).cast("bigint").alias("n_flagged"))


def top_anomalies(spark: SparkSession, root: str, smooth_n: int = 3, days: int = 7, k: int = 20,
                  as_of: dt.datetime = REPORT_HOUR) -> DataFrame:
    """The ``k`` metrics of all batches whose newest scored point has the highest smoothed score.

    Only each metric's rank-1 rows reach the global top-k, which Spark runs as
    a partial top-k per task followed by one small merge.
    """
    m, s = _tables(spark, root)
    keys = ("metric_batch_name", "metric_name")
    scored = trim_to_newest(A.scored_points(m, s, None, as_of, days), 1 + smooth_n, keys)
    sm = A.smooth_scores(scored, smooth_n, keys).where(F.col("metric_recency_rank") == 1)
    per = sm.groupBy(*keys).agg(F.max("prob_anomaly_smooth").alias("score"),
                                F.max("metric_timestamp").alias("newest_ts"))
    top = per.orderBy(F.col("score").desc(), "metric_batch_name", "metric_name").limit(k)
    w = Window.orderBy(F.col("score").desc(), "metric_batch_name", "metric_name")
    return top.select(F.row_number().over(w).cast("int").alias("position"), "metric_batch_name", "metric_name",
                      "newest_ts", "score")


def investigate(metrics: DataFrame, scores: DataFrame, names: DataFrame | None, metric_name: str | None,
                today: dt.date, days: int = 7, limit: int = 100) -> DataFrame:
    """Drill-down: points joined with every raw score row since ``today - days``, newest first.

    With ``metric_name`` it is one metric; with ``names`` (a frame of metric
    names) every listed metric at once, each cut to its own ``limit`` rows.
    """
    start = dt.datetime.combine(today - dt.timedelta(days=days), dt.time())
    m = metrics.where(F.col("metric_timestamp") >= ts_lit(start))
    sc = scores.where(F.col("metric_timestamp") >= ts_lit(start))
    if metric_name is not None:
        m = m.where(F.col("metric_name") == F.lit(metric_name))
        sc = sc.where(F.col("metric_name") == F.lit(metric_name))
    if names is not None:
        m = m.join(names, "metric_name", "left_semi")
    j = m.join(sc.select("metric_name", "metric_timestamp", "prob_normal", "prob_anomaly"),
               ["metric_name", "metric_timestamp"], "inner")
    cols = ["metric_timestamp", "metric_batch_name", "metric_name", "metric_value", "prob_normal", "prob_anomaly"]
    if names is None:
        return j.select(*cols).orderBy(F.col("metric_timestamp").desc()).limit(limit)
    w = Window.partitionBy("metric_name").orderBy(F.col("metric_timestamp").desc())
    return j.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= limit).select(*cols)


def investigate_metric(spark: SparkSession, root: str, metric_name: str = "gw_requests_in_flight",
                       today: dt.date = REPORT_DAY, days: int = 7, limit: int = 100) -> DataFrame:
    """One metric's points and raw scores over the last ``days`` calendar days, newest first, at most ``limit``."""
    m, s = _tables(spark, root)
    return investigate(m, s, None, metric_name, today, days, limit)


def investigate_firing_metrics(spark: SparkSession, root: str, batch: str = WEB_BATCH,
                               params: AlertParams | None = None, today: dt.date = REPORT_DAY,
                               as_of: dt.datetime = REPORT_HOUR) -> DataFrame:
    """The drill-down of every firing metric at once, each cut to 100 rows."""
    params = params or batch_settings(spark, root, batch).alert
    m, s = _tables(spark, root)
    firing = A.alert(m, s, batch, params, as_of, order=False).select("metric_name").distinct()
    return investigate(m, s, firing, None, today)


def alert_backtest(spark: SparkSession, root: str, batch: str = WEB_BATCH, params: AlertParams | None = None,
                   first_run: dt.datetime = dt.datetime(2026, 11, 24, 1), last_run: dt.datetime = REPORT_HOUR
                   ) -> DataFrame:
    """Replay the hourly alert run at every whole hour from ``first_run`` to ``last_run``.

    Each run sees only points and scores at or before its hour. One row per run
    and firing metric (see ``operators.alerts.replay_runs``).
    """
    params = params or batch_settings(spark, root, batch).alert
    m, s = _tables(spark, root)
    runs = A.replay_runs(m, s, {batch: params}, first_run, last_run)
    return runs.where(F.col("level") >= params.threshold).select("run_ts", "metric_name", "newest_ts", "smooth")
