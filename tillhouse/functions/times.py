"""Date and time arithmetic on UTC timestamps.

Timestamps are ``timestamp_ntz``. Spark's ``date_trunc``, ``date_format`` and ``timestampdiff``
convert such values through the session time zone, which shifts them around DST transitions;
the expressions here are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def utc_now() -> datetime:
    """The present, as jobs take it: in UTC and without a zone."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a naive UTC datetime to a ``timestamp_ntz`` literal."""
    if dt.tzinfo is not None:
        raise ValueError(f"expected a UTC time without a zone, got {dt.isoformat()}")
    return F.expr(f"TIMESTAMP_NTZ '{dt.isoformat(' ')}'")


def hours(count: int) -> Column:
    """Return an interval of ``count`` hours for timestamp arithmetic and duration comparisons."""
    return F.expr(f"INTERVAL {count:d} HOURS")


def truncate_to_day(ts: Column | str) -> Column:
    return as_column(ts).cast("date")


def truncate_to_month(ts: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(truncate_to_day(ts), "month")


def month_index(ts: Column | str) -> Column:
    """Return an index that increases by one each calendar month."""
    return F.year(ts) * 12 + F.month(ts)


def year_month(ts: Column | str) -> Column:
    """Return the month as a yyyyMM integer, e.g. 202501."""
    return F.year(ts) * 100 + F.month(ts)


def day_of_week(ts: Column | str) -> Column:
    """Return the ISO day of the week: Monday is 1 and Sunday is 7."""
    return F.weekday(ts) + 1


def start_of_hour(ts: Column | str) -> Column:
    return F.timestamp_add(
        "HOUR", F.hour(ts), truncate_to_day(ts).cast("timestamp_ntz")
    )


def epoch_micros(ts: Column | str) -> Column:
    """Return microseconds since the Unix epoch."""
    return F.call_function(
        "div", as_column(ts) - timestamp_literal(EPOCH), _one_microsecond()
    )


def days_between_floor(start: Column | str, end: Column | str) -> Column:
    """Count complete 24-hour days from ``start`` to ``end``."""
    return F.extract(F.lit("DAY"), as_column(end) - as_column(start))


def days_between_ceil(start: Column | str, end: Column | str) -> Column:
    """Count 24-hour days from ``start`` to a later ``end``, rounding partial days up."""
    return days_between_floor(start, as_column(end) - _one_microsecond()) + 1


def midnight_key(ts: Column | str) -> Column:
    """Return the calendar dimension key (yyyyMMddHHmm) for the start of the day.

    Keys are derived from the timestamp alone, so fact loads need no calendar dimension join.
    """
    return (year_month(ts).cast("bigint") * 100 + F.dayofmonth(ts)) * 10_000


def hour_key(ts: Column | str) -> Column:
    """Return the calendar dimension key for the timestamp's hour."""
    return midnight_key(ts) + F.hour(ts) * 100


def _one_microsecond() -> Column:
    return F.expr("INTERVAL 1 MICROSECOND")
