"""Queries that users write themselves, over the tables of a store."""

from __future__ import annotations

import datetime as dt
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from vigilo.session import ensure_utc
from vigilo.sources.tables import read_table


def user_table(spark: SparkSession, root: str, query: str | DataFrame, ts: dt.datetime) -> DataFrame:
    """The rows of a user's query: a DataFrame as it is, or Spark SQL text.

    The text names tables of the store in braces, as in ``FROM {metrics}``, and
    reads the run time (UTC) as ``:ts``.
    """
    if isinstance(query, DataFrame):
        return query
    ensure_utc(spark)
    names = {name for _, name, _, _ in Formatter().parse(query) if name}
    run_time = ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)
    return spark.sql(query, args={"ts": run_time}, **{name: read_table(spark, root, name) for name in names})
