"""Which settings a single-batch job runs with when its caller gives none."""

from __future__ import annotations

from pyspark.sql import SparkSession

from vigilo.config import BatchParams, params_for
from vigilo.plans.defaults import FOREST, WEB_ALERT, WEB_BATCH, WEB_SCORE, WEB_TRAIN
from vigilo.sources.tables import read_table


def batch_settings(spark: SparkSession, root: str, batch: str) -> BatchParams:
    """The standard report's settings for its own batch, those of ``batch_config`` for any other."""
    if batch == WEB_BATCH:
        return BatchParams(batch, train=WEB_TRAIN, score=WEB_SCORE, model=FOREST, alert=WEB_ALERT)
    return params_for(read_table(spark, root, "batch_config"), batch)
