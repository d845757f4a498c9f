"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_lit(value: dt.datetime) -> Column:
    """A UTC timestamp literal (naive datetimes are taken as UTC)."""
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.to_timestamp(F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")))


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(year, month, day, hour, minute, second)


def hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero (negative when start is later)."""
    return F.timestamp_diff("HOUR", start, end)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", start, end)


def conform_value(value: Column, fill: float = 0.0) -> Column:
    """A metric value as double: null or unparsable input becomes ``fill``.

    NaN and infinities pass through as they are.
    """
    return F.coalesce(value.try_cast("double"), F.lit(fill).cast("double"))


# A decimal number with optional sign, fraction and exponent, after trimming.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def trim_space(text: Column) -> Column:
    """Text without white space (spaces, tabs, line ends) at both ends."""
    return F.btrim(text, F.lit(" \t\n\r\f\v"))


def parse_amount(text: Column) -> Column:
    """Money text as a double; anything that is not a plain decimal number is 0.0.

    Accepts ``12.50``, `` 12.5 ``, ``-4.99`` and ``1.250e+01``. Rejects null,
    empty text, ``n/a``, ``12,50``, ``NaN``, ``Infinity`` and numbers beyond
    the double range.
    """
    t = trim_space(text)
    parsed = t.try_cast("double")
    ok = t.rlike(DECIMAL_TEXT) & parsed.isNotNull() & ~F.isnan(parsed) & (F.abs(parsed) != F.lit(float("inf")))
    return F.when(ok, parsed).otherwise(F.lit(0.0))


def round2(value: Column) -> Column:
    """Round to 2 places: value x 100 rounded half to even, then / 100."""
    return F.rint(value * F.lit(100.0)) / F.lit(100.0)


def is_finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def time_text(ts: Column) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss`` (fraction dropped)."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def day_end(ts: Column) -> Column:
    """Midnight after the UTC day of ``ts`` (the end of a daily period)."""
    return F.date_trunc("day", ts) + F.expr("INTERVAL 1 DAY")


def hour_end(ts: Column) -> Column:
    """The whole hour after ``ts`` (the end of an hourly period)."""
    return F.date_trunc("hour", ts) + F.expr("INTERVAL 1 HOUR")
