"""Structured Streaming versions of ingest, scoring and alerting.

- ``stream_ingest``: raw events to hourly count points with a watermark on
  event time; closed windows are appended to a day-partitioned metric
  dataset by Spark's file sink, which with its checkpoint is exactly-once:
  a restart neither repeats nor loses a closed window.
- ``stream_score``: each micro-batch of new metric points is scored with the
  latest model of its metric and the stored history (lags need earlier
  points, which a streaming DataFrame cannot window over), inside
  ``foreachBatch``.
- ``stream_alert``: each micro-batch of new scores re-evaluates the alert gate
  for the metrics it touches and appends their report messages.

``foreachBatch`` sinks write one folder per batch id in overwrite mode, so a
batch replayed after a failure replaces its own output instead of adding a
copy.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.config import AlertParams, FeatureParams
from vigilo.functions.columns import ts_lit
from vigilo.operators import alerts as A
from vigilo.operators import features as FT
from vigilo.operators import models as MD
from vigilo.operators import reports as R
from vigilo.session import checkpoint_dir


def source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder, or a glob matching a single file."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return path if store.getFileStatus(place).isDirectory() else f"{path[:-1]}[{path[-1]}]"


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for a stream's sink and checkpoint under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def hourly_counts(events: DataFrame, delay: str = "5 minutes", batch: str = "app_hourly") -> DataFrame:
    """Streaming hourly counts per event name; each event id counts at most once.

    Windows are [t - 1 h, t) on ``event_ts`` and stamped with t. Repeated
    deliveries of an event id are dropped while the watermark keeps them in
    state, which bounds the state; a delivery behind the watermark may be
    dropped as too late.
    """
    ev = (events.select("event_id", "event_ts", "event_name")
                .withWatermark("event_ts", delay)
                .dropDuplicatesWithinWatermark(["event_id"]))
    g = ev.groupBy(F.window("event_ts", "1 hour"), "event_name").agg(F.count(F.lit(1)).alias("n"))
    return g.select(F.col("window.end").alias("metric_timestamp"), F.lit(batch).alias("metric_batch_name"),
                    F.concat(F.col("event_name"), F.lit("_count_last1h")).alias("metric_name"),
                    F.col("n").cast("double").alias("metric_value"))


def stream_ingest(spark: SparkSession, events_path: str, out: str, checkpoint: str, delay: str = "5 minutes",
                  max_files_per_trigger: int | None = None, wait: bool = True):
    """Run the hourly ingest stream from the event files at ``events_path`` into the metric dataset ``out``."""
    schema = spark.read.parquet(events_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(source_path(spark, events_path))
    rows = hourly_counts(events, delay).withColumn("metric_date", F.to_date("metric_timestamp"))
    q = (rows.writeStream.format("parquet").outputMode("append").partitionBy("metric_date")
             .option("checkpointLocation", checkpoint).option("path", out)
             .trigger(availableNow=True).start())
    if wait:
        q.awaitTermination()
    return q


def replay_ingest(spark: SparkSession, events: DataFrame, landing: str, out: str, checkpoint: str, every: dt.timedelta,
                  delay: str = "5 minutes") -> None:
    """Stream stored events in the order in which they were received, as if they arrived now.

    The events received in each span of ``every`` land together in the folder
    ``landing``, and the stream takes them up before the next ones land. So the
    watermark moves on as it does in production, and state stays bounded by it.
    Events that land again after a restart lie behind the watermark and add nothing.
    """
    received = F.col("received_at")
    at, last = events.agg(F.min(received), F.max(received)).first()
    while at is not None and at <= last:
        span = events.where((received >= ts_lit(at)) & (received < ts_lit(at + every)))
        span.write.mode("append").parquet(landing)
        stream_ingest(spark, landing, out, checkpoint, delay)
        at += every


def score_new_points(new_points: DataFrame, history: DataFrame, models: DataFrame, batch: str | None,
                     params: FeatureParams, as_of: dt.datetime, on_missing: str = "skip",
                     model_names: DataFrame | None = None) -> DataFrame:
    """Scores of the new points, with features built over the stored history of their metrics."""
    names = new_points.select("metric_name").distinct()
    hist = history.join(names, "metric_name", "left_semi")
    f = FT.build_features(hist, batch, params, as_of, keep=("metric_batch_name",))
    v = FT.feature_vectors(FT.finite_rows(f, params.n_lags), FT.feature_names(params), keep=["metric_batch_name"])
    v = v.join(new_points.select("metric_name", "metric_timestamp").distinct(),
               ["metric_name", "metric_timestamp"], "left_semi")
    return MD.score_forests(v, models, on_missing, FT.feature_names(params), model_names=model_names)


def stream_score(spark: SparkSession, metrics_path: str, models: DataFrame, out: str, checkpoint: str,
                 batch: str | None, params: FeatureParams, as_of: dt.datetime, wait: bool = True,
                 model_names: DataFrame | None = None):
    """Score each micro-batch of new points from ``metrics_path`` into ``out/batch_id=<id>``."""
    schema = spark.read.parquet(metrics_path).schema
    stream = spark.readStream.schema(schema).parquet(source_path(spark, metrics_path))
    if batch is not None:
        stream = stream.where(F.col("metric_batch_name") == F.lit(batch))

    def score_batch(new_points: DataFrame, batch_id: int) -> None:
        history = spark.read.parquet(metrics_path)
        scores = score_new_points(new_points, history, models, batch, params, as_of, model_names=model_names)
        scores.withColumn("metric_date", F.to_date("metric_timestamp")).write.mode("overwrite").parquet(
            os.path.join(out, f"batch_id={batch_id}"))

    q = (stream.writeStream.foreachBatch(score_batch).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())
    if wait:
        q.awaitTermination()
    return q


def stream_alert(spark: SparkSession, scores_path: str, metrics: DataFrame, recipients: DataFrame, out: str,
                 checkpoint: str, batch: str, params: AlertParams, as_of: dt.datetime, today: dt.date,
                 wait: bool = True):
    """Re-evaluate the gate for metrics with new scores and append their messages to ``out/batch_id=<id>``."""
    schema = spark.read.parquet(scores_path).schema
    stream = spark.readStream.schema(schema).parquet(source_path(spark, scores_path))

    def alert_batch(new_scores: DataFrame, batch_id: int) -> None:
        names = new_scores.select("metric_name").distinct()
        scores = spark.read.parquet(scores_path).join(names, "metric_name", "left_semi")
        pts = metrics.join(names, "metric_name", "left_semi")
        rows = A.alert(pts, scores, batch, params, as_of, order=False)
        msgs = R.messages(rows, recipients, today)
        msgs.write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}"))

    q = (stream.writeStream.foreachBatch(alert_batch).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())
    if wait:
        q.awaitTermination()
    return q
