"""Feature rows shared by training and scoring.

A feature row is one metric point with the differences of its last few
values (lags count rows, not time) and calendar one-hot columns. Everything
is a window over the metric, so one shuffle on the metric key serves rank,
newest time and lags alike.

Order of evaluation matters, because models see features built this way: lookback
filter first; then rank, newest time, lags and calendar columns over the
whole lookback; then, together, the complete-lags, newest-N and freshness
filters. The first ``n_lags + 1`` points of the lookback therefore never get
a feature row, even when older data exists.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilo.config import FeatureParams
from vigilo.functions.columns import hours_between, is_finite, ts_lit
from vigilo.sources.tables import scan_metrics

METRIC_KEY = ("metric_name",)


def _w(keys: Sequence[str]):
    return Window.partitionBy(*keys)


def recency_rank(df: DataFrame, keys: Sequence[str] = METRIC_KEY, name: str = "metric_recency_rank") -> DataFrame:
    """Rank points newest first; tied timestamps share a rank and leave gaps."""
    return df.withColumn(name, F.rank().over(_w(keys).orderBy(F.col("metric_timestamp").desc())))


def recency_rank_by_hour(df: DataFrame, keys: Sequence[str] = METRIC_KEY, name: str = "metric_recency_rank") -> DataFrame:
    """``recency_rank`` without a window over a whole series.

    Points are ranked within each hour; the row counts of the later hours, from
    a table of one row per metric and hour, are added.
    """
    # a struct, since null names inside it still join
    hour = F.struct(*keys, F.date_trunc("hour", "metric_timestamp").alias("hour"))
    x = df.withColumn("_hour", hour)
    sizes = x.groupBy("_hour").agg(F.count(F.lit(1)).alias("_size"))
    newer = (Window.partitionBy(*[f"_hour.{k}" for k in keys]).orderBy(F.col("_hour.hour").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    later = sizes.select("_hour", F.coalesce(F.sum("_size").over(newer), F.lit(0)).alias("_later"))
    within = F.rank().over(Window.partitionBy("_hour").orderBy(F.col("metric_timestamp").desc()))
    return x.withColumn(name, within).join(later, "_hour").select(
        *df.columns, (F.col(name) + F.col("_later")).cast("int").alias(name))


def trim_to_newest(df: DataFrame, n: int, keys: Sequence[str] = METRIC_KEY, dense: bool = False) -> DataFrame:
    """Keep the rows ranked ``<= n`` per metric (ties kept) and nothing else.

    Written as a lone ranking filter so Spark plans it as a per-group limit
    that runs before the shuffle (``WindowGroupLimit``): each map task ships
    at most the newest ``n`` ranks of each metric, however long the series.
    """
    fn = F.dense_rank() if dense else F.rank()
    r = "_trim_rank"
    return (df.withColumn(r, fn.over(_w(keys).orderBy(F.col("metric_timestamp").desc())))
              .where(F.col(r) <= F.lit(n)).drop(r))


def lag_order(keys: Sequence[str] = METRIC_KEY):
    """Rows in time order; ties broken by value, NaN after all numbers."""
    return _w(keys).orderBy(F.col("metric_timestamp").asc(), F.col("metric_value").asc())


def value_lags(df: DataFrame, n_lags: int, keys: Sequence[str] = METRIC_KEY) -> DataFrame:
    """``x_metric_value_lag{k}`` = value k rows earlier, k = 0..n_lags + 1."""
    w = lag_order(keys)
    cols = [F.col("metric_value").alias("x_metric_value_lag0")]
    cols += [F.lag("metric_value", k).over(w).alias(f"x_metric_value_lag{k}") for k in range(1, n_lags + 2)]
    return df.select("*", *cols)


CHUNK_SECONDS = 3600


def chunked_lags(df: DataFrame, n_lags: int, keys: Sequence[str] = METRIC_KEY,
                 chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """``x_metric_value_lag{k}``, k = 0..n_lags + 1, without a window over a whole series.

    Rows fall into fixed time chunks per metric. Lags are taken inside each
    chunk (one task per chunk, so a hot series spreads over many tasks);
    only the first ``n_lags + 1`` rows of a chunk can reach back into earlier
    chunks. Those come from a per-metric window over the chunk edges (the
    first and last ``n_lags + 1`` rows of every chunk), a table of at most
    ``2 (n_lags + 1)`` rows per chunk. Every row's predecessors within
    ``n_lags + 1`` positions are in that edge table, so the result equals a
    window over the whole series (rows in time order, ties by value).
    """
    k = n_lags + 1
    ts, v = F.col("metric_timestamp"), F.col("metric_value")
    chunk = F.floor(F.unix_micros("metric_timestamp") / F.lit(chunk_seconds * 1_000_000)).cast("long")
    x = df.withColumn("_chunk", chunk)
    wc = Window.partitionBy(*keys, "_chunk")
    asc = wc.orderBy(ts.asc(), v.asc())
    x = x.withColumn("_pos", F.row_number().over(asc)).withColumn("_cnt", F.count(F.lit(1)).over(wc))
    x = x.select("*", *[F.lag("metric_value", j).over(asc).alias(f"_local{j}") for j in range(1, k + 1)])
    edges = x.where((F.col("_pos") <= k) | (F.col("_pos") > F.col("_cnt") - k)).select(
        *keys, "_chunk", "_pos", "metric_value")
    ew = Window.partitionBy(*keys).orderBy("_chunk", "_pos")
    edge_lags = edges.select(*keys, "_chunk", "_pos",
                             *[F.lag("metric_value", j).over(ew).alias(f"_edge{j}") for j in range(1, k + 1)])
    edge_lags = edge_lags.where(F.col("_pos") <= k).select(
        *[F.col(c).alias(f"_e_{c}") for c in (*keys, "_chunk", "_pos")], *[f"_edge{i}" for i in range(1, k + 1)])
    # null-safe on the keys: rows with a null name form a series of their own
    cond = None
    for c in (*keys, "_chunk", "_pos"):
        eq = x[c].eqNullSafe(edge_lags[f"_e_{c}"])
        cond = eq if cond is None else cond & eq
    j = x.join(edge_lags, cond, "left").drop(*[f"_e_{c}" for c in (*keys, "_chunk", "_pos")])
    lags = [F.col("metric_value").alias("x_metric_value_lag0")]
    lags += [F.when(F.col("_pos") > F.lit(i), F.col(f"_local{i}")).otherwise(F.col(f"_edge{i}"))
             .alias(f"x_metric_value_lag{i}") for i in range(1, k + 1)]
    helper = ["_chunk", "_pos", "_cnt", *[f"_local{i}" for i in range(1, k + 1)], *[f"_edge{i}" for i in range(1, k + 1)]]
    return j.select(*[c for c in j.columns if c not in helper], *lags)


def diff_names(n_lags: int) -> list[str]:
    return [f"x_metric_value_lag{k}_diff" for k in range(n_lags + 1)]


def lag_differences(df: DataFrame, n_lags: int) -> DataFrame:
    """``x_metric_value_lag{k}_diff`` = lag k - lag k+1, k = 0..n_lags (on ``value_lags`` output)."""
    return df.select("*", *[
        (F.col(f"x_metric_value_lag{k}") - F.col(f"x_metric_value_lag{k + 1}")).alias(f"x_metric_value_lag{k}_diff")
        for k in range(n_lags + 1)])


def hour_one_hot_cols(ts: Column) -> list[Column]:
    """``x_hour_is_0`` .. ``x_hour_is_23``: 1 when the UTC hour is h."""
    h = F.hour(ts)
    return [(h == F.lit(i)).cast("int").alias(f"x_hour_is_{i}") for i in range(24)]


def dayofweek_one_hot_cols(ts: Column) -> list[Column]:
    """``x_dayofweek_is_0`` .. ``x_dayofweek_is_6`` against Spark's day numbers (Sunday 1 .. Saturday 7).

    Day numbers run 1 to 7 while the columns test 0 to 6, so column 0 is
    always 0 and a Saturday has every day flag at 0. Models depend on this
    exact layout.
    """
    d = F.dayofweek(ts)
    return [(d == F.lit(i)).cast("int").alias(f"x_dayofweek_is_{i}") for i in range(7)]


def calendar_cols(ts: Column, hour_of_day: bool = True, is_am: bool = True, is_weekday: bool = True) -> list[Column]:
    """The three switchable calendar columns."""
    out = []
    if hour_of_day:
        out.append(F.hour(ts).cast("int").alias("x_hour_of_day"))
    if is_am:
        out.append((F.hour(ts) < F.lit(12)).cast("int").alias("x_is_am"))
    if is_weekday:
        out.append(F.dayofweek(ts).between(2, 6).cast("int").alias("x_is_weekday"))
    return out


def calendar_vector(ts: Column, hour_of_day: bool = True, is_am: bool = True, is_weekday: bool = True) -> Column:
    """The calendar features as an array (the same values as the column builders above).

    They depend on hour and weekday alone, so each row looks them up in two small constant tables.
    """
    by_hour = [[float(h == i) for i in range(24)] for h in range(24)]
    by_day = [[float(d == i) for i in range(7)] for d in range(1, 8)]
    flags = [c.cast("double") for c in calendar_cols(ts, hour_of_day, is_am, is_weekday)]
    return F.concat(F.get(F.lit(by_hour), F.hour(ts)), F.get(F.lit(by_day), F.dayofweek(ts) - 1), *([F.array(*flags)] if flags else []))


def calendar_names(hour_of_day: bool = True, is_am: bool = True, is_weekday: bool = True) -> list[str]:
    names = [f"x_hour_is_{i}" for i in range(24)] + [f"x_dayofweek_is_{i}" for i in range(7)]
    if hour_of_day:
        names.append("x_hour_of_day")
    if is_am:
        names.append("x_is_am")
    if is_weekday:
        names.append("x_is_weekday")
    return names


def calendar_features(df: DataFrame, hour_of_day: bool = True, is_am: bool = True,
                      is_weekday: bool = True, ts_col: str = "metric_timestamp") -> DataFrame:
    """Add hour and weekday one-hots and the calendar columns for ``ts_col``."""
    ts = F.col(ts_col)
    return df.select("*", *hour_one_hot_cols(ts), *dayofweek_one_hot_cols(ts),
                     *calendar_cols(ts, hour_of_day, is_am, is_weekday))


def feature_names(p: FeatureParams) -> list[str]:
    """Model feature order: differences, hour flags, day flags, calendar columns."""
    return diff_names(p.n_lags) + calendar_names(p.hour_of_day, p.is_am, p.is_weekday)


def complete_lags(n_lags: int) -> Column:
    """True when lags 0..n_lags + 1 are all present (NaN counts as present)."""
    cond = F.lit(True)
    for k in range(n_lags + 2):
        cond = cond & F.col(f"x_metric_value_lag{k}").isNotNull()
    return cond


def build_features(metrics: DataFrame, batch: str | None, p: FeatureParams, as_of: dt.datetime,
                   now: dt.datetime | Column | None = None, until: dt.datetime | None = None,
                   keys: Sequence[str] = METRIC_KEY, keep: Sequence[str] = ()) -> DataFrame:
    """Feature rows of one batch (or all batches when ``batch`` is None).

    ``now`` may be a key column, for points that were dealt to several runs.
    Reads points with ``metric_timestamp >= as_of - p.days`` (no upper bound
    unless ``until``), ignores null names, and keeps rows whose lags
    0..n_lags + 1 exist, ranked ``<= p.max_n`` (ties kept; ``None`` keeps
    all) and whose metric's newest point is at most ``p.max_age_h`` whole
    hours before ``now`` (a future point passes).

    When ``max_n`` is set, the lookback is first cut to the rows of the
    newest ``max_n + n_lags + 1`` distinct timestamps per metric. That set
    holds every kept row and all of its lag rows, and rank and newest time
    are unchanged on it, so the cut is exact even with tied timestamps; it
    lets each map task drop old rows before the shuffle.

    Without ``max_n`` every row is kept, and lags are computed by time chunks
    (``chunked_lags``), so that no task holds a whole series. Both ways give the
    same rows.
    """
    now = as_of if now is None else now
    now = now if isinstance(now, Column) else ts_lit(now)
    carried = tuple(c for c in (*keys, *keep) if c in metrics.columns)
    df = scan_metrics(metrics, batch, as_of, p.days, until, carried).where(F.col("metric_name").isNotNull())
    if p.max_n is None:
        return _features_of_all_rows(df, p, now, keys, keep)
    df = trim_to_newest(df, p.max_n + p.n_lags + 1, keys, dense=True)
    w = _w(keys)
    lw = lag_order(keys)
    lags = [F.col("metric_value").alias("x_metric_value_lag0")]
    lags += [F.lag("metric_value", k).over(lw).alias(f"x_metric_value_lag{k}") for k in range(1, p.n_lags + 2)]
    df = df.select(
        "*",
        F.rank().over(w.orderBy(F.col("metric_timestamp").desc())).alias("metric_recency_rank"),
        F.max("metric_timestamp").over(w).alias("metric_last_updated"),
        *lags,
    )
    keep_cond = complete_lags(p.n_lags)
    keep_cond = keep_cond & (hours_between(F.col("metric_last_updated"), now) <= F.lit(p.max_age_h))
    keep_cond = keep_cond & (F.col("metric_recency_rank") <= F.lit(p.max_n))
    return _feature_columns(df.where(keep_cond), p, keys, keep)


def _features_of_all_rows(df: DataFrame, p: FeatureParams, now: Column, keys: Sequence[str],
                          keep: Sequence[str]) -> DataFrame:
    """Feature rows without a newest-N limit: chunked lags and a per-metric freshness table.

    The newest time per metric is a partial aggregation (one row per metric),
    joined back on the metric key; no step sorts a whole series in one task.
    """
    out = chunked_lags(df, p.n_lags, keys).where(complete_lags(p.n_lags))
    if p.max_age_h is not None:
        newest = df.groupBy(*keys).agg(F.max("metric_timestamp").alias("metric_last_updated"))
        fresh = newest.where(hours_between(F.col("metric_last_updated"), now) <= F.lit(p.max_age_h))
        out = out.join(fresh.select(*keys), list(keys), "left_semi")
    return _feature_columns(out, p, keys, keep)


def _feature_columns(df: DataFrame, p: FeatureParams, keys: Sequence[str], keep: Sequence[str]) -> DataFrame:
    ts = F.col("metric_timestamp")
    diffs = [(F.col(f"x_metric_value_lag{k}") - F.col(f"x_metric_value_lag{k + 1}")).alias(f"x_metric_value_lag{k}_diff")
             for k in range(p.n_lags + 1)]
    extra = [c for c in dict.fromkeys((*keep, *[k for k in keys if k != "metric_name"]))
             if c not in ("metric_timestamp", "metric_name", "metric_value")]
    return df.select(
        *extra, "metric_timestamp", "metric_name", "metric_value", *diffs,
        *hour_one_hot_cols(ts), *dayofweek_one_hot_cols(ts),
        *calendar_cols(ts, p.hour_of_day, p.is_am, p.is_weekday),
    )


def feature_vectors(features: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Pack the ``x_`` columns, in model order, into one ``array<double>`` column ``features``."""
    return features.select(*keep, "metric_timestamp", "metric_name", "metric_value",
                           F.array(*[F.col(c).cast("double") for c in cols]).alias("features"))


def finite_rows(features: DataFrame, n_lags: int) -> DataFrame:
    """Drop feature rows with a NaN or infinite difference; models refuse them.

    Calendar columns are always finite, so only the differences are tested,
    column by column (code-generated, unlike a lambda over an array).
    """
    cond = F.lit(True)
    for c in diff_names(n_lags):
        cond = cond & is_finite(F.col(c))
    return features.where(cond)


def latest_n(df: DataFrame, n: int, keys: Sequence[str] = METRIC_KEY) -> DataFrame:
    """Newest ``n`` points per metric with their rank; ties at the cut are all kept."""
    return recency_rank(df, keys).where(F.col("metric_recency_rank") <= F.lit(n))


def feature_vectors_by_batch(metrics: DataFrame, params: dict[str, FeatureParams], as_of: dt.datetime,
                             now: dt.datetime | None = None, finite: bool = False) -> DataFrame:
    """Feature vectors of several batches in one plan, each batch with its own feature parameters.

    Points join a broadcast table of per-batch parameters (one row per batch),
    so the metric table is scanned once. Lags are taken up to the largest lag
    count, the pre-shuffle cut keeps the largest ``max_n + n_lags + 1``
    distinct timestamps of any batch (a superset of what each needs), and
    each row is filtered and packed by its own batch's parameters; there is
    one packing branch per distinct parameter combination. Equals building
    every batch alone. Every batch needs a ``max_n``. ``finite`` drops the
    rows with a NaN or infinite feature, which models refuse.
    """
    now = as_of if now is None else now
    if any(p.max_n is None for p in params.values()):
        raise ValueError("every batch needs a newest-N limit here")
    spark = metrics.sparkSession
    rows = [(b, p.n_lags, p.max_n, p.days, p.max_age_h, p.hour_of_day, p.is_am, p.is_weekday)
            for b, p in params.items()]
    table = F.broadcast(spark.createDataFrame(rows, "metric_batch_name string, n_lags int, max_n int, days int, "
                                                    "max_age_h int, hod boolean, am boolean, wd boolean"))
    widest = max(p.days for p in params.values())
    top_lag = max(p.n_lags for p in params.values()) + 1
    keys = ("metric_batch_name", "metric_name")
    df = scan_metrics(metrics, None, as_of, widest).where(F.col("metric_name").isNotNull())
    df = df.join(table.select("metric_batch_name", "days"), "metric_batch_name")
    df = df.where(F.col("metric_timestamp") >= ts_lit(as_of) - F.make_dt_interval(days=F.col("days"))).drop("days")
    df = trim_to_newest(df, max(p.max_n + p.n_lags + 1 for p in params.values()), keys, dense=True)
    w = _w(keys)
    lw = lag_order(keys)
    lags = [F.col("metric_value").alias("x_metric_value_lag0")]
    lags += [F.lag("metric_value", k).over(lw).alias(f"x_metric_value_lag{k}") for k in range(1, top_lag + 1)]
    df = df.select("*", F.rank().over(w.orderBy(F.col("metric_timestamp").desc())).alias("metric_recency_rank"),
                   F.max("metric_timestamp").over(w).alias("metric_last_updated"), *lags)
    df = df.join(table, "metric_batch_name")
    keep = (F.col("metric_recency_rank") <= F.col("max_n")) & (
        hours_between(F.col("metric_last_updated"), ts_lit(now)) <= F.col("max_age_h"))
    for k in range(1, top_lag + 1):
        keep = keep & ((F.lit(k) > F.col("n_lags") + F.lit(1)) | F.col(f"x_metric_value_lag{k}").isNotNull())
    return pack_by_batch(df.where(keep), params, finite)


def vectors_of_all_rows(metrics: DataFrame, params: dict[str, FeatureParams], finite: bool = False) -> DataFrame:
    """Feature vectors of every row of several batches, without lookback, row or age limit.

    Each batch's own lag count and calendar switches apply; lags are computed by
    time chunks, so no task holds a whole series.
    """
    spark = metrics.sparkSession
    rows = [(b, p.n_lags, p.hour_of_day, p.is_am, p.is_weekday) for b, p in params.items()]
    table = F.broadcast(spark.createDataFrame(rows, "metric_batch_name string, n_lags int, hod boolean, am boolean, wd boolean"))
    top_lag = max(p.n_lags for p in params.values())
    df = scan_metrics(metrics, None, dt.datetime.max, None).where(F.col("metric_name").isNotNull())
    df = chunked_lags(df.join(table, "metric_batch_name"), top_lag, ("metric_batch_name", "metric_name"))
    missing = [F.col(f"x_metric_value_lag{k}").isNull() & (F.lit(k) <= F.col("n_lags") + F.lit(1)) for k in range(1, top_lag + 2)]
    return pack_by_batch(df.where(~functools.reduce(Column.__or__, missing)), params, finite)


def pack_by_batch(df: DataFrame, params: dict[str, FeatureParams], finite: bool = False) -> DataFrame:
    """Pack lags and calendar values into the vector of each row's batch, with the feature names.

    ``finite`` keeps only rows whose features are all finite. Calendar values always are, so the
    differences are tested, before anything is packed.
    """
    ts = F.col("metric_timestamp")
    diffs = [F.col(f"x_metric_value_lag{k}") - F.col(f"x_metric_value_lag{k + 1}") for k in range(max(p.n_lags for p in params.values()) + 1)]
    if finite:
        for k, diff in enumerate(diffs):
            df = df.where((F.lit(k) > F.col("n_lags")) | is_finite(diff))
    features, names = None, None
    for combo in sorted({(p.n_lags, p.hour_of_day, p.is_am, p.is_weekday) for p in params.values()}):
        n_lags, hod, am, wd = combo
        match = ((F.col("n_lags") == F.lit(n_lags)) & (F.col("hod") == F.lit(hod)) & (F.col("am") == F.lit(am))
                 & (F.col("wd") == F.lit(wd)))
        arr = F.concat(F.array(*diffs[:n_lags + 1]), calendar_vector(ts, hod, am, wd))
        lit_names = F.array(*[F.lit(c) for c in diff_names(n_lags) + calendar_names(hod, am, wd)])
        features = F.when(match, arr) if features is None else features.when(match, arr)
        names = F.when(match, lit_names) if names is None else names.when(match, lit_names)
    return df.select("metric_batch_name", "metric_name", "metric_timestamp", "metric_value",
                     names.alias("feature_cols"), features.alias("features"))
