"""Jobs that take a user's own metric, feature or alert query, as Spark SQL text or a DataFrame."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilo.config import ModelParams
from vigilo.functions.columns import is_finite, ts_lit
from vigilo.operators import alerts as A
from vigilo.operators import features as FT
from vigilo.operators import ingest as IG
from vigilo.operators import models as MD
from vigilo.operators import reports as R
from vigilo.plans.defaults import FOREST, REPORT_DAY, REPORT_HOUR, WEB_BATCH
from vigilo.sources.queries import user_table
from vigilo.sources.sinks import store_once, write_metrics, write_outbox, write_scores
from vigilo.sources.tables import read_table

# Share of error events per app version and day, and the number of users ever seen.
APP_HEALTH = """
SELECT concat('error_share_', version, '_last24h') AS metric_name,
       count_if(failed) / count(*) AS metric_value, metric_timestamp
FROM (SELECT date_trunc('DAY', event_ts) + INTERVAL 1 DAY AS metric_timestamp, context.app_version AS version,
             event_id, bool_or(event_name <=> 'error') AS failed
      FROM {app_events} WHERE context.app_version IS NOT NULL AND event_id IS NOT NULL GROUP BY 1, 2, 3)
GROUP BY metric_timestamp, version
UNION ALL
SELECT 'users_seen_total', count(DISTINCT user_id), NULL FROM {app_events}
"""

# Each point against the same hour of the day before and of the week before.
# A point is sent on to the two later times that it is compared with, so one
# grouping replaces two joins.
SAME_HOUR_CHANGES = f"""
SELECT at AS metric_timestamp, metric_name, max(own) AS metric_value,
       max(own) - max(day) AS x_day_diff, max(own) - max(week) AS x_week_diff
FROM (SELECT metric_name, inline(array(
          named_struct('at', metric_timestamp, 'own', metric_value, 'day', double(NULL), 'week', double(NULL)),
          named_struct('at', metric_timestamp + INTERVAL 24 HOURS, 'own', double(NULL), 'day', metric_value, 'week', double(NULL)),
          named_struct('at', metric_timestamp + INTERVAL 168 HOURS, 'own', double(NULL), 'day', double(NULL), 'week', metric_value)))
      FROM {{metrics}}
      WHERE metric_batch_name = '{WEB_BATCH}' AND metric_name IS NOT NULL AND metric_timestamp IS NOT NULL
        AND abs(metric_value) < double('Infinity'))
GROUP BY at, metric_name
"""

# Metrics whose newest value lies outside the range of their past week.
OUT_OF_RANGE = """
WITH recent AS (
  SELECT DISTINCT metric_timestamp, metric_batch_name, metric_name, metric_value FROM {metrics}
  WHERE metric_timestamp BETWEEN :ts - INTERVAL 7 DAYS AND :ts AND NOT isnan(metric_value)),
newest AS (SELECT metric_batch_name, metric_name, max(metric_timestamp) AS at FROM recent GROUP BY ALL),
week AS (
  SELECT metric_batch_name, metric_name, at,
         min(metric_value) FILTER (WHERE metric_timestamp < at) AS low,
         max(metric_value) FILTER (WHERE metric_timestamp < at) AS high,
         min(metric_value) FILTER (WHERE metric_timestamp = at) AS newest_low,
         max(metric_value) FILTER (WHERE metric_timestamp = at) AS newest_high
  FROM recent JOIN newest USING (metric_batch_name, metric_name) GROUP BY ALL),
marked AS (
  SELECT recent.*, metric_timestamp = at AND (metric_value > high OR metric_value < low) AS outside
  FROM recent JOIN week USING (metric_batch_name, metric_name) WHERE newest_high > high OR newest_low < low)
SELECT metric_timestamp, metric_batch_name, metric_name, metric_value,
       CAST(outside AS DOUBLE) AS prob_anomaly_smooth, CAST(outside AS INT) AS alert_status
FROM marked
"""


def ingest_custom_metrics(spark: SparkSession, root: str, query: str | DataFrame = APP_HEALTH,
                          batch: str = "app_custom", ts: dt.datetime = REPORT_HOUR, out: str | None = None,
                          mode: str = "append") -> DataFrame:
    """Points of a user's metric query, stored to ``out`` when given.

    The query returns ``metric_name``, ``metric_value`` and, if it likes,
    ``metric_timestamp``; a point without a time gets the run time ``ts``.
    """
    rows = user_table(spark, root, query, ts)
    given = F.col("metric_timestamp") if "metric_timestamp" in rows.columns else F.lit(None).cast("timestamp")
    points = IG.conform_batch(rows.withColumn("metric_timestamp", F.coalesce(given, ts_lit(ts))), batch)
    if out is not None:
        write_metrics(points, out, mode)
    return points


def score_custom_features(spark: SparkSession, root: str, query: str | DataFrame = SAME_HOUR_CHANGES,
                          split: dt.datetime = dt.datetime(2026, 11, 28), batch: str = WEB_BATCH,
                          model: ModelParams = FOREST, as_of: dt.datetime = REPORT_HOUR,
                          out: str | None = None) -> DataFrame:
    """Forests over a user's own features: fitted on rows before ``split``, scoring the rows from then on.

    The query returns one row per ``metric_name`` and ``metric_timestamp`` with
    ``metric_value`` and the features, which are all columns named ``x_...`` in
    their order. Rows with a null or non-finite feature are left out, and so are
    metrics without a row before ``split``. Scores are appended to ``out`` when given.
    """
    found = user_table(spark, root, query, as_of)
    names = [c for c in found.columns if c.startswith("x_")]
    if not names:
        raise ValueError("the feature query returns no column named x_...")
    usable = reduce(lambda a, b: a & b, [F.col(c).isNotNull() & is_finite(F.col(c).cast("double")) for c in names])
    rows = store_once(found.select("metric_timestamp", "metric_name", "metric_value", *names).where(usable), "features")
    vectors = FT.feature_vectors(rows.withColumn("metric_batch_name", F.lit(batch)), names, keep=["metric_batch_name"])
    before = F.col("metric_timestamp") < ts_lit(split)
    models = MD.fit_forests(vectors.where(before), names, model, as_of)
    fitted = vectors.where(before).select("metric_name").distinct()
    scores = MD.score_forests(vectors.where(~before), models, "skip", names, model_names=fitted)
    if out is not None:
        scores = store_once(scores, "scores")
        write_scores(scores, out)
    return rows.join(scores, ["metric_timestamp", "metric_name"])


def alert_custom_query(spark: SparkSession, root: str, query: str | DataFrame = OUT_OF_RANGE,
                       as_of: dt.datetime = REPORT_HOUR, today: dt.date = REPORT_DAY, out: str | None = None,
                       style: R.ReportStyle = R.STANDARD_STYLE, chart_rows: int = 72) -> DataFrame:
    """The rows of a user's alert query; every metric in them fires.

    The query returns the columns of ``operators.alerts.ALERT_COLS``. Rows with
    a null or NaN in one of them are dropped. With ``out``, one message per
    metric goes to its batch's recipients; it charts the newest ``chart_rows``
    rows of the metric, and all of them are returned.
    """
    rows = A.clean_alert_rows(user_table(spark, root, query, as_of)).select(*A.ALERT_COLS)
    if out is not None:
        rows = store_once(rows, "alerts")
        newest = Window.partitionBy("metric_batch_name", "metric_name").orderBy(
            F.col("metric_timestamp").desc(), F.col("metric_value").desc())
        charted = rows.withColumn("_row", F.row_number().over(newest)).where(F.col("_row") <= chart_rows).drop("_row")
        recipients = R.recipient_table(read_table(spark, root, "batch_config"))
        write_outbox(R.messages(charted, recipients, today, style), out)
    return rows
