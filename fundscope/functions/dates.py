"""Calendar fields of wall-clock (zone-less) submission times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundscope.functions.numeric import col_

MICROS_PER_DAY = 86_400_000_000


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def calendar_fields(ts: str | Column, prefix: str = "") -> list[Column]:
    """year, month, day, quarter, weekday (Monday 0 .. Sunday 6), hour and minute."""
    t = col_(ts)
    return [
        F.year(t).alias(f"{prefix}year"),
        F.month(t).alias(f"{prefix}month"),
        F.dayofmonth(t).alias(f"{prefix}day"),
        F.quarter(t).alias(f"{prefix}quarter"),
        F.weekday(t).alias(f"{prefix}weekday"),
        F.hour(t).alias(f"{prefix}hour"),
        F.minute(t).alias(f"{prefix}minute"),
    ]


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock time, independent of any zone."""
    return F.timestamp_diff("MICROSECOND", _epoch(), col_(ts).cast("timestamp_ntz"))


def epoch_nanos(ts: str | Column) -> Column:
    return (epoch_micros(ts) * F.lit(1000)).cast("long")


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole elapsed 24-hour days from ``start`` to ``end`` (floor), not calendar-date difference."""
    micros = F.timestamp_diff("MICROSECOND", col_(start).cast("timestamp_ntz"), col_(end).cast("timestamp_ntz"))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
