"""From stored scores to alert rows.

Order of evaluation: lookback filter and inner join of points with scores;
average repeated scores of a point; rank newest first; smooth over the whole
lookback; flag; cut to the newest ``max_n`` ranks; summarise the cut rows;
gate metrics; sort. Freshness is that of the newest scored point.

All windows share the metric key, so after the join there is one shuffle on
the metric. Before it, a per-metric limit keeps only the ranks smoothing can
reach (``max_n + smooth_n``), so a long series ships only its newest rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilo.config import AlertParams
from vigilo.functions.columns import hours_between, ts_lit
from vigilo.operators.features import METRIC_KEY, recency_rank_by_hour, trim_to_newest
from vigilo.sources.tables import scan_metrics, since

ALERT_COLS = ["metric_timestamp", "metric_batch_name", "metric_name", "metric_value",
              "prob_anomaly_smooth", "alert_status"]


def _w(keys: Sequence[str]):
    return Window.partitionBy(*keys)


def join_scores(points: DataFrame, scores: DataFrame) -> DataFrame:
    """Inner join of metric points with score rows on name and timestamp.

    Unscored points disappear and every pair of a point row and a score row
    is one output row. When both sides carry the ``metric_date`` partition
    column it joins too, which lets Spark prune the score side by day.
    """
    keys = ["metric_name", "metric_timestamp"]
    if "metric_date" in points.columns and "metric_date" in scores.columns:
        keys.append("metric_date")
    s = scores.select(*keys, "prob_normal", "prob_anomaly")
    return points.join(s, keys, "inner")


def average_duplicate_scores(joined: DataFrame) -> DataFrame:
    """Mean ``prob_anomaly`` per timestamp, batch, name and value, with the pair count.

    NaN values group together; the same name and time with different values
    stay apart.
    """
    return (joined.groupBy("metric_timestamp", "metric_batch_name", "metric_name", "metric_value")
                  .agg(F.avg("prob_anomaly").alias("prob_anomaly"), F.count(F.lit(1)).alias("n_pairs")))


def scored_points(metrics: DataFrame, scores: DataFrame, batch: str | None, as_of: dt.datetime,
                  days: int, until: dt.datetime | None = None) -> DataFrame:
    """A batch's points in the lookback paired with their averaged stored score."""
    start = as_of - dt.timedelta(days=days)
    pts = scan_metrics(metrics, batch, as_of, days, until)
    sc = since(scores, start, until)
    return average_duplicate_scores(join_scores(pts, sc))


def smooth_scores(scored: DataFrame, smooth_n: int, keys: Sequence[str] = METRIC_KEY) -> DataFrame:
    """Rank newest first (ties share a rank) and average ``prob_anomaly`` over ranks r .. r + smooth_n.

    The frame holds the row itself, rows tied with it and older rows, so
    ``smooth_n = 3`` spans up to four ranks; it is shorter at the start of
    history.
    """
    w = _w(keys)
    ranked = scored.withColumn("metric_recency_rank", F.rank().over(w.orderBy(F.col("metric_timestamp").desc())))
    frame = w.orderBy("metric_recency_rank").rangeBetween(0, smooth_n)
    return ranked.withColumn("prob_anomaly_smooth", F.avg("prob_anomaly").over(frame))


def smooth_long_scores(scored: DataFrame, smooth_n: int, keys: Sequence[str] = METRIC_KEY,
                       block_ranks: int = 10_000) -> DataFrame:
    """``smooth_scores`` for histories of any length: no task holds a whole series.

    Ranks are cut into blocks. The oldest rows that a block's frames reach lie
    in later blocks, so each row is also sent to the blocks that need it and
    kept only in its own.
    """
    ranked = recency_rank_by_hour(scored, keys)
    rank = F.col("metric_recency_rank")
    own = F.floor(rank / block_ranks)
    needed_from = F.floor(F.greatest(rank - smooth_n, F.lit(0)) / block_ranks)
    sent = ranked.withColumn("_block", F.explode(F.sequence(needed_from, own)))
    frame = _w([*keys, "_block"]).orderBy("metric_recency_rank").rangeBetween(0, smooth_n)
    return (sent.withColumn("prob_anomaly_smooth", F.avg("prob_anomaly").over(frame))
                .where(F.col("_block") == own).drop("_block"))


def flag(smooth: Column, threshold: float | Column, debug: bool | Column = False) -> Column:
    """1 when the debug switch is on or the smoothed score reaches the threshold; NaN never does."""
    thr = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    dbg = debug if isinstance(debug, Column) else F.lit(bool(debug))
    return F.when(dbg, F.lit(1)).when(~F.isnan(smooth) & (smooth >= thr), F.lit(1)).otherwise(F.lit(0))


def alert_flags(smoothed: DataFrame, threshold: float, debug: bool = False) -> DataFrame:
    return smoothed.withColumn("alert_status", flag(F.col("prob_anomaly_smooth"), threshold, debug))


def summary_cols(last_n: int | Column, keys: Sequence[str] = METRIC_KEY) -> list[Column]:
    """Per-metric window aggregates over the kept rows.

    ``has_alert_in_window_last_n``: a flag among ranks ``<= last_n``;
    ``metric_name_n_observations``: kept rows; ``has_alert_in_max_n``: any
    flag; ``metric_newest_ts``: newest kept time (that of rank 1).
    """
    w = _w(keys)
    ln = last_n if isinstance(last_n, Column) else F.lit(last_n)
    return [
        F.max(F.when(F.col("metric_recency_rank") <= ln, F.col("alert_status")).otherwise(F.lit(0))).over(w)
         .alias("has_alert_in_window_last_n"),
        F.count(F.lit(1)).over(w).alias("metric_name_n_observations"),
        F.max("alert_status").over(w).alias("has_alert_in_max_n"),
        F.max("metric_timestamp").over(w).alias("metric_newest_ts"),
    ]


def alert_history(metrics: DataFrame, scores: DataFrame, batch: str | None, p: AlertParams,
                  as_of: dt.datetime, now: dt.datetime | None = None, keys: Sequence[str] = METRIC_KEY,
                  until: dt.datetime | None = None) -> DataFrame:
    """Flagged scored history cut to ``p.max_n`` ranks, with per-metric gate columns.

    Every metric with scored points in the lookback is present, firing or not.
    Adds ``hours_since_update`` (newest joined point to ``now``) and ``fires``.
    """
    now = as_of if now is None else now
    scored = scored_points(metrics, scores, batch, as_of, p.days, until)
    scored = trim_to_newest(scored, p.max_n + p.smooth_n, keys)
    smoothed = smooth_scores(scored, p.smooth_n, keys)
    flagged = alert_flags(smoothed, p.threshold, p.debug).where(F.col("metric_recency_rank") <= F.lit(p.max_n))
    out = flagged.select("*", *summary_cols(p.last_n, keys))
    out = out.withColumn("hours_since_update", hours_between(F.col("metric_newest_ts"), ts_lit(now)))
    return out.withColumn("fires", gate(p.max_age_h, p.min_obs))


def gate(max_age_h: int | Column, min_obs: int | Column) -> Column:
    """A metric fires when a newest-window row is flagged, it is fresh and has enough kept rows."""
    ma = max_age_h if isinstance(max_age_h, Column) else F.lit(max_age_h)
    mo = min_obs if isinstance(min_obs, Column) else F.lit(min_obs)
    return ((F.col("has_alert_in_window_last_n") == F.lit(1))
            & (F.col("hours_since_update") <= ma)
            & (F.col("metric_name_n_observations") >= mo))


def clean_alert_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any alert column."""
    cond = F.lit(True)
    for c in ALERT_COLS:
        cond = cond & F.col(c).isNotNull()
    cond = cond & ~F.isnan("metric_value") & ~F.isnan("prob_anomaly_smooth")
    return df.where(cond)


def alert_rows(history: DataFrame, order: bool = True) -> DataFrame:
    """The kept rows of firing metrics, cleaned, by name then time."""
    out = clean_alert_rows(history.where(F.col("fires"))).select(*ALERT_COLS)
    return out.orderBy("metric_name", "metric_timestamp") if order else out


def alert(metrics: DataFrame, scores: DataFrame, batch: str, p: AlertParams, as_of: dt.datetime,
          now: dt.datetime | None = None, order: bool = True) -> DataFrame:
    """Recent scored history of every metric of ``batch`` that fires now."""
    return alert_rows(alert_history(metrics, scores, batch, p, as_of, now), order)


def alert_params_table(spark, params: dict[str, AlertParams]) -> DataFrame:
    """One row per batch with its alert parameters (a small table built from the configuration)."""
    rows = [(name, p.smooth_n, float(p.threshold), p.max_n, p.days, p.last_n, p.max_age_h, p.min_obs, bool(p.debug))
            for name, p in params.items()]
    schema = ("metric_batch_name string, smooth_n int, threshold double, max_n int, days int, last_n int, "
              "max_age_h int, min_obs int, debug boolean")
    return spark.createDataFrame(rows, schema)


def alert_history_by_batch(metrics: DataFrame, scores: DataFrame, params: dict[str, AlertParams],
                           as_of: dt.datetime, now: dt.datetime | None = None) -> DataFrame:
    """``alert_history`` for several batches in one plan, each batch with its own parameters.

    Each table is scanned once: points join a broadcast table of per-batch
    parameters (one row per batch), the lookback is a per-row bound, and the
    pre-shuffle cut keeps the largest ``max_n + smooth_n`` of all batches
    (a superset of what each batch needs). Window frames need constant
    offsets, so smoothing is computed once per distinct ``smooth_n`` and each
    row takes its own. The result equals running every batch alone.
    """
    now = as_of if now is None else now
    spark = metrics.sparkSession
    table = F.broadcast(alert_params_table(spark, params))
    widest = max(p.days for p in params.values())
    start = as_of - dt.timedelta(days=widest)
    pts = scan_metrics(metrics, None, as_of, widest).join(table.select("metric_batch_name", "days"),
                                                          "metric_batch_name")
    pts = pts.where(F.col("metric_timestamp") >= ts_lit(as_of) - F.make_dt_interval(days=F.col("days")))
    scored = average_duplicate_scores(join_scores(pts.drop("days"), since(scores, start)))
    keys = ("metric_batch_name", "metric_name")
    reach = max(p.max_n + p.smooth_n for p in params.values())
    scored = trim_to_newest(scored, reach, keys).join(table, "metric_batch_name")
    return _judge_by_batch(scored, params, keys, ts_lit(now))


def _judge_by_batch(scored: DataFrame, params: dict[str, AlertParams], keys: Sequence[str], now: Column) -> DataFrame:
    """Smooth, flag, cut and gate scored points that carry the parameters of their batch."""
    w = _w(keys)
    ranked = scored.withColumn("metric_recency_rank", F.rank().over(w.orderBy(F.col("metric_timestamp").desc())))
    smooth = _by_value("smooth_n", {p.smooth_n for p in params.values()},
                       lambda n: F.avg("prob_anomaly").over(w.orderBy("metric_recency_rank").rangeBetween(0, n)))
    flagged = ranked.withColumn("prob_anomaly_smooth", smooth)
    flagged = flagged.withColumn("alert_status", flag(F.col("prob_anomaly_smooth"), F.col("threshold"), F.col("debug")))
    flagged = flagged.where(F.col("metric_recency_rank") <= F.col("max_n"))
    out = flagged.select("*", *summary_cols(F.col("last_n"), keys))
    out = out.withColumn("hours_since_update", hours_between(F.col("metric_newest_ts"), now))
    return out.withColumn("fires", gate(F.col("max_age_h"), F.col("min_obs")))


def _by_value(name: str, values: set[int], make: Callable[[int], Column]) -> Column:
    """A column that needs a constant, made once for each value that column ``name`` takes."""
    out = F.lit(None)
    for value in sorted(values):
        out = F.when(F.col(name) == F.lit(value), make(value)).otherwise(out)
    return out


def replay_runs(metrics: DataFrame, scores: DataFrame, params: dict[str, AlertParams], first_run: dt.datetime,
                last_run: dt.datetime) -> DataFrame:
    """What hourly alert runs would have found, for every batch of ``params`` and whole hour of the span.

    Each run sees only points and scores up to its hour. One row per run and
    metric that passes every gate but the threshold: ``newest_ts`` and
    ``smooth`` of its newest alert row, and ``level``, the highest smoothed
    score in its newest window. The metric fires at thresholds up to ``level``,
    which is infinite in debug mode.

    A point is copied only to the runs that need it. These judge their newest
    ``last_n`` ranks and report their newest clean row, each smoothed over
    ``smooth_n`` older ranks. So a point leaves once ``last_n + smooth_n`` newer
    points have arrived that are clean in every run, or ``max_n + smooth_n`` of any
    kind. Runs between which a metric's points stay the same are judged once. Whether
    a run has ``min_obs`` points is told by the time of the ``min_obs``-th newest,
    which the points carry.
    """
    table = F.broadcast(alert_params_table(metrics.sparkSession, params).withColumns(
        {"reach": F.col("max_n") + F.col("smooth_n"), "judged": F.col("last_n") + F.col("smooth_n")}))
    start = first_run - dt.timedelta(days=max(p.days for p in params.values()))
    pts = scan_metrics(metrics, None, start, 0, last_run).where(F.col("metric_batch_name").isin(list(params)))
    keys = ("metric_batch_name", "metric_name")
    scored = average_duplicate_scores(join_scores(pts, since(scores, start, last_run))).join(table, "metric_batch_name")
    ts, hour = F.col("metric_timestamp"), F.expr("INTERVAL 1 HOUR")
    hour_from = lambda t: F.date_trunc("hour", t + hour - F.expr("INTERVAL 1 MICROSECOND"))
    never = ts_lit(last_run + dt.timedelta(hours=1))
    newer = _by_value("reach", {p.max_n + p.smooth_n for p in params.values()},
                      lambda n: F.lead("metric_timestamp", n).over(_w(keys).orderBy("metric_timestamp")))
    # points of one time share a rank, so all stay as long as the last of them
    order = _w(keys).orderBy("metric_timestamp")
    smoothed = _by_value("smooth_n", {p.smooth_n for p in params.values()},
                         lambda n: F.avg("prob_anomaly").over(_w(keys).orderBy("_rank").rangeBetween(0, n)))
    clean = F.col("metric_value").isNotNull() & ~F.isnan("metric_value") & ~F.isnan("_smooth") & F.col("metric_name").isNotNull()
    scored = scored.withColumn("_rank", F.rank().over(_w(keys).orderBy(ts.desc()))).withColumn("_smooth", smoothed)
    scored = scored.withColumn("_clean", F.sum(F.when(clean, 1).otherwise(0)).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    newer_clean = _by_value("judged", {p.last_n + p.smooth_n for p in params.values()},
                            lambda n: F.min("metric_timestamp").over(_w(keys).orderBy("_clean").rangeBetween(n, n)))
    nth_newest = lambda name, values: _by_value(name, values, lambda n: F.lag("metric_timestamp", max(n, 1) - 1).over(order))
    left = scored.select(
        "*", F.least(F.coalesce(newer, never), F.coalesce(newer_clean, never)).alias("left"),
        nth_newest("min_obs", {p.min_obs for p in params.values()}).alias("oldest_needed"),
        nth_newest("max_n", {p.max_n for p in params.values()}).alias("oldest_kept")).drop("_rank", "_smooth", "_clean")
    same_time = _w([*keys, "metric_timestamp"])
    left = left.withColumns({c: F.max(c).over(same_time) for c in ("left", "oldest_needed", "oldest_kept")})
    first = F.greatest(hour_from(ts), ts_lit(first_run))
    last = F.least(F.date_trunc("hour", ts + F.make_dt_interval(days=F.col("days"))), ts_lit(last_run), hour_from(F.col("left")) - hour)
    runs = left.withColumn("first", first).withColumn("gone", last + hour).where("first < gone").drop("left")
    # the hours at which a metric's points change; ``first`` and ``gone`` are among them
    changes = F.sort_array(F.array_distinct(F.flatten(F.collect_set(F.array("first", "gone")).over(_w(keys)))))
    place = lambda c: F.array_position("changes", F.col(c)).cast("int")
    spans = F.arrays_zip(F.slice("changes", place("first"), place("gone") - place("first")).alias("run_ts"),
                         F.slice("changes", place("first") + 1, place("gone") - place("first")).alias("until"))
    runs = runs.withColumn("changes", changes).select("*", F.inline(spans)).drop("first", "gone", "changes")
    run_keys = ("run_ts", "until", *keys)
    newest = F.col("metric_recency_rank") <= F.col("last_n")
    level = F.when(newest & F.col("debug"), F.lit(float("inf"))).when(
        newest & ~F.isnan("prob_anomaly_smooth"), F.col("prob_anomaly_smooth"))
    judged = _judge_by_batch(runs, params, run_keys, F.col("run_ts")).withColumn("level", F.max(level).over(_w(run_keys)))
    judged = judged.withColumns({c: F.max(F.when(F.col("metric_recency_rank") == 1, F.col(c))).over(_w(run_keys))
                                 for c in ("oldest_needed", "oldest_kept")})
    best = F.max(F.struct("metric_timestamp", "prob_anomaly_smooth"))
    same = ("level", "metric_newest_ts", "oldest_needed", "oldest_kept")
    found = clean_alert_rows(judged.where("level is not null")).groupBy(*run_keys).agg(best.alias("best"), *[F.max(c).alias(c) for c in same])
    found = found.withColumn("run_ts", F.explode(F.sequence("run_ts", F.col("until") - hour, hour))).join(table, "metric_batch_name")
    # beyond max_n points, only those tied with the last one are kept
    enough = (F.col("min_obs") <= 0) | ((F.col("oldest_needed") >= F.col("run_ts") - F.make_dt_interval(days=F.col("days"))) & (
        (F.col("min_obs") <= F.col("max_n")) | (F.col("oldest_needed") == F.col("oldest_kept"))))
    return found.where(enough & (hours_between(F.col("metric_newest_ts"), F.col("run_ts")) <= F.col("max_age_h"))).select(
        "run_ts", *keys, F.col("best.metric_timestamp").alias("newest_ts"), F.col("best.prob_anomaly_smooth").alias("smooth"), "level")
