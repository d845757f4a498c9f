"""Per-metric models on Spark: fit, save, pick the latest and score.

Fitting groups the training vectors by metric and runs the forest kernel in
``applyInArrow``. A group holds a metric's training rows, which the
training row limit (``train_max_n``) normally bounds. Without such a limit,
series of more than ``chunk_rows`` rows ship only the rows some tree samples
(at most ``trees x 256``); their training score range is then computed in a
second, distributed scoring pass.

Scoring pairs feature rows with their metric's model by ``cogroup``, never by
joining a model onto each row. Rows of a metric are split into chunks of at
most about ``chunk_rows`` by a hash of the row, and the model is sent once to each
chunk, so a long series spreads over many tasks.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilo.config import ModelParams
from vigilo.functions.columns import ts_lit
from vigilo.operators import forest as FO
from vigilo.sources.sinks import store_once

MODEL_TYPES = ("iforest",)
CHUNK_ROWS = 20_000
TASKS_PER_CORE = 4

FIT_SCHEMA = T.StructType([
    T.StructField("metric_name", T.StringType()),
    T.StructField("metric_batch_name", T.StringType()),
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("feature_cols", T.ArrayType(T.StringType())),
    T.StructField("n_train", T.LongType()),
    T.StructField("train_seconds", T.DoubleType()),
    T.StructField("model", T.BinaryType()),
])

RAW_SCHEMA = T.StructType([
    T.StructField("metric_name", T.StringType()),
    T.StructField("metric_timestamp", T.TimestampType()),
    T.StructField("metric_value", T.DoubleType()),
    T.StructField("raw_score", T.DoubleType()),
    T.StructField("prob_anomaly", T.DoubleType()),
])


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` over every core of the cluster before a Python grouped map.

    Model fits are costly per row, so the small shuffle in front of them must
    not be merged into a few tasks by adaptive execution; an explicit
    partition count is left as it is. The count differs from
    ``spark.sql.shuffle.partitions`` on purpose: an identical hash
    partitioning would be dropped as redundant, leaving the preceding
    (coalescible) shuffle in charge. Several tasks per core even out the
    uneven number of metrics that hashing puts in each task.
    """
    spark = df.sparkSession
    n = max(2, TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    if n == int(spark.conf.get("spark.sql.shuffle.partitions")):
        n += 1
    return df.repartition(n, *keys)


def check_model_type(model_type: str) -> None:
    if model_type not in MODEL_TYPES:
        raise ValueError(f"unknown model type {model_type!r}; supported: {', '.join(MODEL_TYPES)}")


def _matrix(rows: pa.Table, name: str, width: int) -> np.ndarray:
    """The ``features`` column as a matrix of ``width`` columns."""
    lists = rows["features"].combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    if (sizes != width).any():
        raise ValueError(f"metric {name!r}: {sizes[sizes != width][0]} features, model expects {width}")
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _row_order(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number each metric's rows 0..n-1 in an order fixed by the row content, with the row count."""
    w = Window.partitionBy(*keys)
    order = w.orderBy("metric_timestamp", "metric_value", F.xxhash64("features"))
    return (df.withColumn("_n", F.count(F.lit(1)).over(w))
              .withColumn("_pos", F.row_number().over(order) - 1))


def _row_order_by_hour(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``_row_order`` without a window over a whole series.

    Rows are numbered within each hour; the hours' row counts, a table of one
    row per metric and hour, tell how many rows come before.
    """
    hour = F.date_trunc("hour", "metric_timestamp")
    per_hour = df.groupBy(*keys, hour.alias("_hour")).agg(F.count(F.lit(1)).alias("_size"))
    series = Window.partitionBy(*keys)
    before = F.sum("_size").over(series.orderBy("_hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_size")
    offsets = per_hour.select(*keys, "_hour", before.alias("_before"), F.sum("_size").over(series).alias("_n"))
    order = Window.partitionBy(*keys, "_hour").orderBy("metric_timestamp", "metric_value", F.xxhash64("features"))
    return (df.withColumn("_hour", hour).withColumn("_pos", F.row_number().over(order) - 1)
              .join(offsets, [*keys, "_hour"]).withColumn("_pos", F.col("_before") + F.col("_pos")).drop("_hour", "_before"))


def fit_forests(vectors: DataFrame, feature_cols: Sequence[str], params: ModelParams, trained_at: dt.datetime,
                model_type: str = "iforest", chunk_rows: int = CHUNK_ROWS, bounded: bool = False) -> DataFrame:
    """One isolation forest per metric of ``vectors`` (finite training vectors).

    ``vectors`` has ``metric_name``, ``metric_batch_name``, ``metric_timestamp``,
    ``metric_value`` and ``features``. Returns one row per metric in the
    ``schemas.MODELS`` layout plus ``train_seconds``; metrics without rows
    give no row. ``bounded`` states that the feature parameters limit each
    metric's rows, so a metric is fitted in one group; otherwise no task holds
    all rows of a metric. Both ways give the same models.
    """
    check_model_type(model_type)
    vectors = vectors.withColumn("trained_at", ts_lit(trained_at))
    if bounded:
        return fit_by_batch(vectors, {None: (feature_cols, params)}, ["metric_name"], model_type)
    long = vectors.groupBy("metric_name").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > chunk_rows)
    long = F.broadcast(store_once(long, "long_series"))
    short = vectors.join(long, "metric_name", "left_anti")
    fitted = fit_by_batch(short, {None: (feature_cols, params)}, ["metric_name"], model_type)
    if long.isEmpty():
        return fitted
    rows = vectors.join(long.select("metric_name"), "metric_name", "left_semi")
    some = _row_order_by_hour(rows, ["metric_name"]).join(_sampled_rows(long, params), ["metric_name", "_pos"], "left_semi")
    partial = store_once(_fit_groups(some, {None: (feature_cols, params)}, ["metric_name"]), "partial_models")
    return fitted.unionByName(_as_models(_fill_score_range(partial, rows, chunk_rows), model_type))


def _sampled_rows(series: DataFrame, params: ModelParams) -> DataFrame:
    """``metric_name, _pos`` of the rows that some tree of a metric's forest samples; ``series`` has the row count ``_n``."""
    n_trees, cap = int(params.n_estimators or FO.DEFAULT_TREES), int(params.max_samples or FO.DEFAULT_MAX_SAMPLES)

    @F.udf("array<int>")
    def drawn(name: str, n: int) -> list[int]:
        return np.unique(FO.sample_indices(params.seed, name, n, n_trees, min(cap, n), params.bootstrap)).tolist()

    return series.select("metric_name", F.explode(drawn("metric_name", "_n")).alias("_pos"))


Plans = dict[str | None, tuple[Sequence[str], ModelParams]]


def fit_by_batch(vectors: DataFrame, plans: Plans, keys: Sequence[str] = ("metric_batch_name", "metric_name"),
                 model_type: str = "iforest") -> DataFrame:
    """One forest per group of ``keys``, with the feature names and parameters of the group's batch.

    All batches, or all training runs, are fitted from one table in one job.
    ``plans`` is keyed by batch name, or has the single key None for any batch.
    ``vectors`` also has ``trained_at``, which may be one of the keys. A group
    is fitted in one task, so a row limit must bound it.
    """
    check_model_type(model_type)
    return _as_models(_fit_groups(_row_order(vectors, keys), plans, keys), model_type)


def _fit_groups(rows: DataFrame, plans: Plans, keys: Sequence[str]) -> DataFrame:
    plans = {batch: (list(cols), params) for batch, (cols, params) in plans.items()}

    def fit_group(rows: pa.Table) -> pa.Table:
        first = rows.select(["metric_name", "metric_batch_name", "trained_at"]).slice(0, 1)
        name, batch = first["metric_name"][0].as_py(), first["metric_batch_name"][0].as_py()
        cols, p = plans[None] if None in plans else plans[batch]
        n = rows["_n"][0].as_py()
        start = time.perf_counter()
        forest = FO.fit(_matrix(rows, name, len(cols)), name, cols, p.n_estimators, p.max_samples,
                        p.contamination, p.seed, n_total=n, positions=rows["_pos"].to_numpy(),
                        max_features=p.max_features, bootstrap=p.bootstrap)
        secs = time.perf_counter() - start
        made = {"feature_cols": pa.array([cols], pa.list_(pa.string())), "n_train": pa.array([n], pa.int64()),
                "train_seconds": pa.array([secs]), "model": pa.array([forest.to_bytes()], pa.binary())}
        for column, value in made.items():
            first = first.append_column(column, value)
        return first

    rows = rows.select("metric_name", "metric_batch_name", "trained_at", "features", "_n", "_pos")
    return spread(rows, *keys).groupBy(*keys).applyInArrow(fit_group, FIT_SCHEMA)


def _as_models(fitted: DataFrame, model_type: str) -> DataFrame:
    return fitted.select("metric_name", "metric_batch_name", F.lit(model_type).alias("model_type"), "trained_at",
                         "n_train", "feature_cols", "model", "train_seconds")


def _fill_score_range(partial: DataFrame, train_rows: DataFrame, chunk_rows: int) -> DataFrame:
    """Add the training score range to models fitted on a sample of their rows.

    Every training row of those metrics is scored, distributed by chunk, and
    the range is a plain min/max aggregation.
    """
    raw = score_raw(train_rows, partial, chunk_rows)
    rng = raw.groupBy("metric_name").agg(F.min("raw_score").alias("score_min"),
                                         F.max("raw_score").alias("score_max"))

    @F.pandas_udf("binary")
    def repack(model: pd.Series, lo: pd.Series, hi: pd.Series) -> pd.Series:
        out = []
        for b, a, c in zip(model, lo, hi):
            f = FO.Forest.from_bytes(b)
            f.score_min, f.score_max = float(a), float(c)
            out.append(f.to_bytes())
        return pd.Series(out, dtype=object)

    patched = partial.join(rng, "metric_name", "inner").withColumn(
        "model", repack("model", "score_min", "score_max")).drop("score_min", "score_max")
    return patched


def score_raw(vectors: DataFrame, models: DataFrame, chunk_rows: int = CHUNK_ROWS,
              expected_cols: Sequence[str] | None = None, carry: Sequence[str] = (),
              keys: Sequence[str] = ("metric_name",)) -> DataFrame:
    """Raw score and ``prob_anomaly`` of every row of ``vectors`` under its metric's model.

    ``models`` has one row per metric (or per value of ``keys``, ``metric_name``
    among them) with ``model``.
    Metrics without a model give no rows (see ``match_models``). ``carry``
    names extra columns of ``vectors`` passed through to the output.
    """
    carry = [c for c in dict.fromkeys([*keys, *carry]) if c not in RAW_SCHEMA.fieldNames()]
    out_schema = T.StructType(list(RAW_SCHEMA.fields) + [vectors.schema[c] for c in carry])
    # only series of several chunks are listed, at most one for every ``chunk_rows`` rows
    many = vectors.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / F.lit(chunk_rows)).cast("int").alias("_chunks"))
    many, chunks = F.broadcast(many.where("_chunks > 1")), F.coalesce("_chunks", F.lit(1))
    v = vectors.join(many, list(keys), "left").withColumn(
        "_chunk", F.pmod(F.xxhash64("metric_timestamp", "metric_value", "features"), chunks).cast("int"))
    m = models.select(*keys, "model").join(many, list(keys), "left").select(
        *keys, "model", F.explode(F.sequence(F.lit(0), chunks - 1)).alias("_chunk"))
    v = v.select("metric_name", "_chunk", "metric_timestamp", "metric_value", "features", *carry)
    expected = list(expected_cols) if expected_cols is not None else None

    def score_group(rows: pa.Table, model: pa.Table) -> pa.Table:
        if not (rows.num_rows and model.num_rows):
            return pa.table({})
        forest = FO.Forest.from_bytes(model["model"][0].as_py())
        name = rows["metric_name"][0].as_py()
        if expected is not None and list(forest.feature_cols) != expected:
            raise ValueError(f"metric {name!r}: model features {forest.feature_cols} differ from {expected}")
        s = forest.raw_scores(_matrix(rows, name, len(forest.feature_cols)))
        rng = forest.score_max - forest.score_min
        p = np.clip((s - forest.score_min) / (rng if np.isfinite(rng) and rng != 0 else 1.0), 0.0, 1.0)
        out = rows.select(["metric_name", "metric_timestamp", "metric_value"])
        out = out.append_column("raw_score", pa.array(s)).append_column("prob_anomaly", pa.array(p))
        for c in carry:
            out = out.append_column(c, rows[c])
        return out

    v = spread(v, *keys, "_chunk")
    m = spread(m, *keys, "_chunk")
    return (v.groupBy(*keys, "_chunk")
             .cogroup(m.groupBy(*keys, "_chunk"))
             .applyInArrow(score_group, out_schema))


def match_models(vectors: DataFrame, model_names: DataFrame, on_missing: str = "error",
                 keys: Sequence[str] = ("metric_name",)) -> DataFrame:
    """Keep the feature rows whose metric has a model.

    ``model_names`` lists the metrics with a model. For models fitted in the
    same job pass the names of the training vectors rather than the fitted
    table, so the check does not run the fits. ``on_missing="error"`` fails
    the job naming up to ten metrics without a model; ``"skip"`` leaves them
    out. Only the missing names (a small, bounded sample) reach the Spark
    driver.
    """
    if on_missing not in ("error", "skip"):
        raise ValueError("on_missing must be 'error' or 'skip'")
    model_names = model_names.select(*keys)
    if on_missing == "error":
        missing = vectors.select(*keys).join(model_names, list(keys), "left_anti")
        # sorted, so that one pass over all partitions finds them
        names = [r["metric_name"] for r in missing.distinct().orderBy("metric_name").limit(10).collect()]
        if names:
            raise RuntimeError(f"no model for metrics: {names}")
        return vectors
    return vectors.join(model_names, list(keys), "left_semi")


def score_forests(vectors: DataFrame, models: DataFrame, on_missing: str = "error",
                  expected_cols: Sequence[str] | None = None, chunk_rows: int = CHUNK_ROWS,
                  model_names: DataFrame | None = None) -> DataFrame:
    """Scores of every feature row in the ``metrics_scored`` layout.

    ``model_names`` (default: the names in ``models``) lists the metrics that
    have a model; see ``match_models``.
    """
    names = models.select("metric_name") if model_names is None else model_names
    vectors = match_models(vectors, names, on_missing)
    raw = score_raw(vectors, models, chunk_rows, expected_cols)
    return to_scores(raw)


def to_scores(raw: DataFrame) -> DataFrame:
    """Raw scoring output in the ``metrics_scored`` layout."""
    return raw.select("metric_timestamp", "metric_name",
                      (F.lit(1.0) - F.col("prob_anomaly")).alias("prob_normal"), "prob_anomaly")


def latest_models(models: DataFrame, keys: Sequence[str] = ("metric_name",)) -> DataFrame:
    """The newest model of each metric by ``trained_at``; of equal ones the one written last.

    Tables written before ``written_at`` existed fall back to the model's content,
    so that every reader picks the same one.
    """
    written = [F.col("written_at").desc_nulls_last()] if "written_at" in models.columns else []
    w = Window.partitionBy(*keys).orderBy(F.col("trained_at").desc(), *written, F.xxhash64("model"))
    return models.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_registry_rows(registry: DataFrame) -> DataFrame:
    """The current registry row per batch and metric: newest ``trained_at``, then greatest ``model_id``."""
    w = Window.partitionBy("metric_batch_name", "metric_name").orderBy(F.col("trained_at").desc(),
                                                                        F.col("model_id").desc())
    return registry.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
