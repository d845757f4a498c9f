"""Streaming jobs over a store folder.

Each job runs its stream to completion over what is available
(``trigger(availableNow=True)``) and returns what the sink holds. Sinks and
checkpoints live in a fresh folder under the session's shared
``spark.checkpoint.dir``; a job can also be pointed at existing folders to
resume.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo import schemas
from vigilo.config import AlertParams, FeatureParams
from vigilo.operators import reports as R
from vigilo.operators.models import latest_models
from vigilo.plans.defaults import REPORT_DAY, REPORT_HOUR, WEB_ALERT, WEB_BATCH, WEB_TRAIN
from vigilo.plans.modeling import FOREST, fit
from vigilo.sources.sinks import write_models
from vigilo.sources.tables import read_table, table_path
from vigilo.streaming import jobs as S


def _folders(spark: SparkSession, name: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    if out is not None and checkpoint is not None:
        return out, checkpoint
    base = S.work_folder(spark, name)
    return out or os.path.join(base, "sink"), checkpoint or os.path.join(base, "checkpoint")


def stream_ingest_metrics(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None,
                          every: dt.timedelta = dt.timedelta(days=14)) -> DataFrame:
    """Hourly count points per event name from the stored events, streamed in order of arrival; closed windows only."""
    out, checkpoint = _folders(spark, "stream-ingest", out, checkpoint)
    events = read_table(spark, root, "app_events").select("event_id", "event_ts", "received_at", "event_name")
    S.replay_ingest(spark, events, os.path.join(S.work_folder(spark, "landing"), "events"), out, checkpoint, every)
    return spark.read.parquet(out).select("metric_timestamp", "metric_batch_name", "metric_name", "metric_value")


STREAM_SCORE = FeatureParams(n_lags=3, max_n=None, days=7, max_age_h=48)


def stream_score_metrics(spark: SparkSession, root: str, batch: str = WEB_BATCH,
                         params: FeatureParams = STREAM_SCORE, as_of: dt.datetime = REPORT_HOUR,
                         out: str | None = None, checkpoint: str | None = None,
                         models_path: str | None = None) -> DataFrame:
    """Score every newly arrived point of a batch with its metric's latest model and stored history.

    Models come from the model table ``models_path``; without one they are
    trained and saved beside the sink before the stream starts.
    """
    out, checkpoint = _folders(spark, "stream-score", out, checkpoint)
    if models_path is None:
        models_path = os.path.join(S.work_folder(spark, "stream-models"), "models")
        write_models(fit(read_table(spark, root, "metrics"), batch, WEB_TRAIN, FOREST, as_of), models_path)
    models = latest_models(spark.read.schema(schemas.MODELS).parquet(models_path))
    S.stream_score(spark, table_path(root, "metrics"), models, out, checkpoint, batch, params, as_of)
    return _read_sink(spark, out, schemas.SCORES)


def stream_alert_metrics(spark: SparkSession, root: str, batch: str = WEB_BATCH, params: AlertParams = WEB_ALERT,
                         as_of: dt.datetime = REPORT_HOUR, today: dt.date = REPORT_DAY, out: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Report messages for the firing metrics among those that received new scores."""
    metrics = read_table(spark, root, "metrics")
    cfg = read_table(spark, root, "batch_config").where(F.col("metric_batch_name") == F.lit(batch))
    out, checkpoint = _folders(spark, "stream-alert", out, checkpoint)
    S.stream_alert(spark, table_path(root, "metrics_scored"), metrics, R.recipient_table(cfg), out, checkpoint,
                   batch, params, as_of, today)
    return _read_sink(spark, out, schemas.OUTBOX)


def _read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows of a sink; empty when no micro-batch has written to it yet."""
    names = [f.name for f in schema.fields]
    try:
        return spark.read.parquet(path).select(*names)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)
