"""Turning raw events into metric batches.

A metric batch is any DataFrame with (time, name, value); ``conform_batch``
stamps it with the batch name and makes the value a non-null double. The
builders here aggregate the raw ``app_events`` table: every event id counts
once however often it was delivered, and periods are stamped with their end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilo.functions.columns import conform_value, day_end, hour_end, parse_amount, trim_space

MONEY_EVENTS = ("purchase", "refund")


def conform_batch(df: DataFrame, batch_name: str, fill: float = 0.0) -> DataFrame:
    """The four metric columns: batch name added, value cast to double (null or unparsable -> ``fill``)."""
    return df.select(
        F.col("metric_timestamp").cast("timestamp").alias("metric_timestamp"),
        F.lit(batch_name).alias("metric_batch_name"),
        F.col("metric_name").cast("string").alias("metric_name"),
        conform_value(F.col("metric_value"), fill).alias("metric_value"))


def union_metrics(*frames: DataFrame) -> DataFrame:
    """UNION ALL of metric definitions; repeats are kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Order of the copies of one event id: earliest delivery first; copies tied on
# received_at are ordered by their payload so the pick does not depend on input order.
DELIVERY_ORDER = ("received_at", "event_ts", "event_name", "source", "amount", "user_id")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: its earliest delivery by ``received_at``.

    The pick is the minimum of a struct ordered by delivery time, then the
    payload (nulls first), so it is deterministic. As an aggregation it
    combines copies on the map side before the shuffle; an event delivered
    very many times costs one row per task, not one sorted group.
    """
    order = [c for c in DELIVERY_ORDER if c in events.columns]
    rest = [c for c in events.columns if c not in order and c != "event_id"]
    first = events.groupBy("event_id").agg(F.min(F.struct(*order, *rest)).alias("_first"))
    return first.select("event_id", *[F.col(f"_first.{c}").alias(c) for c in events.columns if c != "event_id"])


def money_amounts(events: DataFrame) -> DataFrame:
    """Purchase and refund events, one per id (its first delivery), with their amount read as a number."""
    cols = ["event_id", *DELIVERY_ORDER]
    ev = deduplicate_events(events.where(F.col("event_name").isin(*MONEY_EVENTS)).select(*cols))
    return ev.select("event_id", "event_name", F.col("amount").alias("amount_text"),
                     parse_amount(F.col("amount")).alias("amount"),
                     amount_decimal(F.col("amount")).alias("amount_dec"), "event_ts", "user_id")


def amount_decimal(text: Column) -> Column:
    """The amount as an exact decimal; null where 26 digits before and 12 after the point can't hold it."""
    amount = parse_amount(text)
    exact = trim_space(text).try_cast("decimal(38,12)")
    return F.when(amount == 0.0, F.lit(0).cast("decimal(38,12)")).when(exact.cast("double") == amount, exact)


def exact_sum(decimals: Column, amounts: Column) -> Column:
    """Sum of amounts that does not depend on the order of the additions.

    Decimals are added and only then turned into a double. Where a decimal
    can't hold an amount or the sum, doubles are added instead.
    """
    exact = F.when(F.count(decimals) == F.count(F.lit(1)), F.try_sum(decimals).cast("double"))
    return F.coalesce(exact, F.sum(amounts))


def daily_user_amounts(events: DataFrame, batch: str = "app_daily") -> DataFrame:
    """One money series per user: the exact decimal sum of amounts per UTC day, stamped at day end."""
    m = money_amounts(events).where(F.col("user_id").isNotNull())
    g = m.groupBy("user_id", day_end(F.col("event_ts")).alias("metric_timestamp")).agg(
        exact_sum(F.col("amount_dec"), F.col("amount")).alias("metric_value"))
    return g.select("metric_timestamp", F.lit(batch).alias("metric_batch_name"),
                    F.concat(F.lit("user_"), F.col("user_id").cast("string"), F.lit("_value_last24h")).alias("metric_name"),
                    "metric_value")


def event_counts(events: DataFrame, period_end: Column, names: list[str] | None = None) -> DataFrame:
    """Distinct event ids per event name and period, stamped with the period end."""
    ev = events if names is None else events.where(F.col("event_name").isin(*names))
    return ev.groupBy(period_end.alias("metric_timestamp"), "event_name").agg(
        F.count_distinct("event_id").alias("n"))


def ratio_metric(numerator: DataFrame, denominator: DataFrame, name: str) -> DataFrame:
    """A metric derived from two others at equal timestamps; a zero denominator gives null.

    Times present on only one side give no row.
    """
    num = numerator.select("metric_timestamp", F.col("metric_value").alias("_num"))
    den = denominator.select("metric_timestamp", F.col("metric_value").alias("_den"))
    j = num.join(den, "metric_timestamp", "inner")
    return j.select("metric_timestamp", F.lit(name).alias("metric_name"),
                    F.try_divide(F.col("_num"), F.col("_den")).alias("metric_value"))


def signup_churn_ratio(events: DataFrame, batch: str = "app_daily") -> DataFrame:
    """Daily signups over churn, on days that have both."""
    c = event_counts(events, day_end(F.col("event_ts")), ["signup", "churn"])
    num = c.where(F.col("event_name") == "signup").select("metric_timestamp", F.col("n").cast("double").alias("metric_value"))
    den = c.where(F.col("event_name") == "churn").select("metric_timestamp", F.col("n").cast("double").alias("metric_value"))
    return conform_batch(ratio_metric(num, den, "signup_churn_ratio_last24h"), batch)


def hourly_points(events: DataFrame, *by: str) -> DataFrame:
    """Hourly app metrics of events that are listed once each, apart for each value of the ``by`` columns.

    ``complete_at`` is when the last event behind a point was received.
    """
    is_purchase = F.col("event_name") == "purchase"
    amount = F.when(is_purchase, F.col("amount"))
    counts = events.groupBy(*by, hour_end(F.col("event_ts")).alias("metric_timestamp"), "event_name").agg(
        F.count("event_id").cast("double").alias("n"), exact_sum(amount_decimal(amount), parse_amount(amount)).alias("total"),
        F.max("received_at").alias("received"))
    hour = Window.partitionBy(*by, "metric_timestamp")  # one row per event name
    pageview = lambda c: F.max(F.when(F.col("event_name") == "pageview", F.col(c))).over(hour)
    counts = counts.withColumn("pageviews", pageview("n")).withColumn("pageviews_received", pageview("received"))

    def point(name: Column, value: Column, received: Column) -> Column:
        return F.struct(name.alias("metric_name"), value.alias("metric_value"), received.alias("complete_at"))

    count = point(F.concat("event_name", F.lit("_count_last1h")), F.col("n"), F.col("received"))
    total = point(F.lit("purchase_amount_last1h"), F.col("total"), F.col("received"))
    ratio = point(F.lit("purchase_per_pageview_last1h"), F.try_divide("n", "pageviews"), F.greatest("received", "pageviews_received"))
    points = (F.when(is_purchase & F.col("pageviews").isNotNull(), F.array(count, total, ratio))
              .when(is_purchase, F.array(count, total)).otherwise(F.array(count)))
    return counts.select(*by, "metric_timestamp", F.inline(points))


def hourly_batch(events: DataFrame, batch: str = "app_hourly") -> DataFrame:
    """Hourly app metrics, each run hour t covering events with ``event_ts`` in [t - 1 h, t).

    ``<event_name>_count_last1h``: distinct events per name; ``purchase_amount_last1h``:
    sum of distinct purchase amounts; ``purchase_per_pageview_last1h``:
    purchases over pageviews of the same hour, where both exist.
    """
    return conform_batch(hourly_points(deduplicate_events(events.select("event_id", *DELIVERY_ORDER))), batch)


def late_corrections(events: DataFrame, batch: str = "app_hourly", delay_seconds: int = 300) -> DataFrame:
    """Hourly points that came out wrong because events arrived after the run that stored them.

    The run for hour t starts ``delay_seconds`` past t. An event counts from its
    first delivery on, so whether a run saw it depends on that delivery alone.
    Both versions of a point come from one pass over the events.
    """
    first = deduplicate_events(events.select("event_id", *DELIVERY_ORDER))
    in_time = F.col("received_at") <= hour_end(F.col("event_ts")) + F.make_dt_interval(secs=F.lit(delay_seconds))
    seen = F.when(in_time, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))
    points = hourly_points(first.withColumn("at_run", F.explode(seen)), "at_run")
    value = lambda at_run: F.max(F.when(F.col("at_run") == at_run, conform_value(F.col("metric_value"))))
    both = points.groupBy("metric_timestamp", F.lit(batch).alias("metric_batch_name"), "metric_name").agg(
        value(True).alias("stored_value"), value(False).alias("correct_value"), F.max("complete_at").alias("complete_at"))
    return both.where(~F.col("stored_value").eqNullSafe(F.col("correct_value")))


def table_health(rows: DataFrame, batch: str = "table_health") -> DataFrame:
    """Per whole hour and source: minutes since its newest row arrived, and rows held, repeats included.

    A source has points from its first row on, also for hours in which nothing
    came. Rows are counted per hour first, so the running totals are over hours.
    """
    start = F.date_trunc("hour", "received_at")
    hour = F.when(start == F.col("received_at"), start).otherwise(start + F.expr("INTERVAL 1 HOUR"))
    came = rows.groupBy("source", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"), F.max("received_at").alias("newest"))
    runs = came.groupBy("source").agg(F.min("hour").alias("from")).select(
        "source", F.explode(F.sequence("from", came.agg(F.max("hour")).scalar(), F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    so_far = Window.partitionBy("source").orderBy("hour")
    held = runs.join(came, ["source", "hour"], "left").select(
        "source", F.col("hour").alias("metric_timestamp"), F.sum("n").over(so_far).alias("held"), F.max("newest").over(so_far).alias("newest"))
    minutes = (F.unix_micros("metric_timestamp") - F.unix_micros("newest")) / 60_000_000
    point = lambda name, v: F.struct(F.concat("source", F.lit(name)).alias("metric_name"), v.cast("double").alias("metric_value"))
    return conform_batch(held.select("metric_timestamp", F.inline(F.array(
        point("_minutes_since_update", minutes), point("_row_count", F.col("held"))))), batch)


def daily_batch(events: DataFrame, batch: str = "app_daily") -> DataFrame:
    """Daily app metrics: per-user money series plus the signup-to-churn ratio."""
    return conform_batch(union_metrics(daily_user_amounts(events, batch).drop("metric_batch_name"),
                                       signup_churn_ratio(events, batch).drop("metric_batch_name")), batch)


def late_deliveries(events: DataFrame, delay_seconds: int = 300, bucket_seconds: int = 1) -> DataFrame:
    """Deliveries a stream with a ``delay_seconds`` watermark on event time may drop.

    Deliveries arrive in ``received_at`` order; one is late when its
    ``event_ts`` is more than the delay before the greatest ``event_ts`` among
    deliveries received strictly earlier. That running maximum is a global
    ordered scan, computed in three levels: over the distinct arrival times of
    a bucket, over the buckets of a day, and over the days. Arrival times are
    whole microseconds, so the default bucket orders at most a million rows
    however heavy the traffic.
    """
    ev = events.select("event_id", "event_ts", "received_at")
    bucket = F.floor(F.unix_micros("received_at") / F.lit(bucket_seconds * 1_000_000))
    placed = ev.withColumn("_bucket", bucket).withColumn("_day", F.floor(F.col("_bucket") * bucket_seconds / 86_400))

    def newest_before(rows: DataFrame, within: list[str], order: str, name: str) -> DataFrame:
        w = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumn(name, F.max("_newest").over(w)).drop("_newest")

    newest = F.max("event_ts").alias("_newest")
    days = newest_before(placed.groupBy("_day").agg(newest), [], "_day", "_days_before")
    buckets = newest_before(placed.groupBy("_day", "_bucket").agg(newest), ["_day"], "_bucket", "_buckets_before")
    times = newest_before(placed.groupBy("_bucket", "received_at").agg(newest), ["_bucket"], "received_at", "_times_before")
    before = times.join(buckets.join(days, "_day"), "_bucket").select(
        "received_at", F.greatest("_times_before", "_buckets_before", "_days_before").alias("_seen"))
    late = ev.join(before, "received_at").where(
        F.col("event_ts") < F.col("_seen") - F.make_dt_interval(secs=F.lit(delay_seconds)))
    behind = F.timestamp_diff("SECOND", F.col("event_ts"), F.col("_seen"))
    return late.select("event_id", "event_ts", "received_at", behind.cast("bigint").alias("behind_seconds"))
