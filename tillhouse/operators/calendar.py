"""Date range planning and row generation for the calendar dimension."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import (
    truncate_to_day,
    day_of_week,
    hour_key,
    timestamp_literal,
    year_month,
)
from tillhouse.functions.trading_hours import trading_periods
from tillhouse.operators.holidays import with_holiday_flag, years_between
from tillhouse.tables import DIM_DATETIME

# The calendar starts no later than HISTORY_START, is generated a year ahead, and is extended when
# fewer than 30 days remain.
HISTORY_START = date(2020, 1, 1)
LOOK_AHEAD = timedelta(days=365)
MARGIN = timedelta(days=30)

HOURLY_GRAIN_MINUTES = 60
_ONE_DAY = timedelta(days=1)


class TimeBounds(NamedTuple):
    """The minimum and maximum values of a timestamp column."""

    first: datetime
    last: datetime


class DateSpan(NamedTuple):
    """An inclusive date range to add to the calendar, with the reason for adding it."""

    first: date
    last: date
    reason: str


def get_time_bounds(df: DataFrame, column: str) -> TimeBounds | None:
    """Return the bounds of a timestamp column, or None if it has no non-null values."""
    first, last = df.agg(F.min(column), F.max(column)).first()
    return None if first is None else TimeBounds(first, last)


def initial_span(order_bounds: TimeBounds | None, now: datetime) -> DateSpan:
    """Return the initial date range: history, the coming year and all orders plus a margin."""
    first = HISTORY_START
    last = (now + LOOK_AHEAD).date()
    if order_bounds is not None:
        first = min(first, order_bounds.first.date().replace(day=1))
        last = max(last, _add_margin(order_bounds.last))
    return DateSpan(first, last, "initial")


def find_missing_spans(
    calendar_bounds: TimeBounds | None, order_bounds: TimeBounds | None, now: datetime
) -> list[DateSpan]:
    """Return the date ranges missing from the stored calendar. Each extends it without a gap."""
    year_ahead = (now + LOOK_AHEAD).date()
    spans = []
    if calendar_bounds is None:
        first, last = HISTORY_START, year_ahead
        spans.append(DateSpan(first, last, "initial"))
    else:
        first = calendar_bounds.first.date()
        last = calendar_bounds.last.date()
        if calendar_bounds.last < now + MARGIN:
            spans.append(DateSpan(last + _ONE_DAY, year_ahead, "future"))
            last = year_ahead
        if first > HISTORY_START:
            spans.append(DateSpan(HISTORY_START, first - _ONE_DAY, "history"))
            first = HISTORY_START
    if order_bounds is not None and order_bounds.first.date() < first:
        spans.append(
            DateSpan(
                order_bounds.first.date().replace(day=1), first - _ONE_DAY, "orders"
            )
        )
    if order_bounds is not None and order_bounds.last.date() > last:
        spans.append(
            DateSpan(last + _ONE_DAY, _add_margin(order_bounds.last), "orders")
        )
    return spans


def build_calendar_rows(
    spark: SparkSession, span: DateSpan, grain_minutes: int = HOURLY_GRAIN_MINUTES
) -> DataFrame:
    """Build one row per interval in ``span``, with all calendar attributes and the ``reason``."""
    if grain_minutes <= 0 or HOURLY_GRAIN_MINUTES % grain_minutes:
        raise ValueError(f"the grain must divide an hour, got {grain_minutes} minutes")
    total_minutes = ((span.last - span.first).days + 1) * 24 * 60
    span_start = timestamp_literal(datetime.combine(span.first, time.min))
    decades = 1 + (span.last.year - span.first.year) // 10
    offsets = spark.range(0, total_minutes, grain_minutes, numPartitions=decades)
    intervals = offsets.select(
        F.timestamp_add("MINUTE", "id", span_start).alias("hour_start")
    )
    years = years_between(spark, span.first, span.last)
    start = F.col("hour_start")
    day = truncate_to_day("hour_start")
    attributes = {
        "datetime_key": hour_key(start) + F.minute(start),
        "calendar_date": day,
        "year": F.year(day),
        "quarter": F.quarter(day),
        "month": F.month(day),
        "week": F.weekofyear(day),
        "day": F.dayofmonth(day),
        "hour": F.hour(start),
        "minute": F.minute(start),
        "day_of_week": day_of_week(day),
        "year_month": year_month(day),
        "year_month_label": F.date_format(day, "yyyy-MM"),
        "month_name": F.monthname(day),
        "day_name": F.dayname(day),
        **trading_periods(start),
    }
    calendar_rows = with_holiday_flag(intervals, "hour_start", years).withColumns(
        attributes
    )
    return DIM_DATETIME.conform(calendar_rows).withColumn("reason", F.lit(span.reason))


def _add_margin(timestamp: datetime) -> date:
    return min(timestamp.date(), date.max - MARGIN) + MARGIN
