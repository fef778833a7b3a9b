"""Compute England's bank holidays for any year."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import truncate_to_day

# Regular holidays moved by proclamation, followed by their replacements and one-off holidays.
CANCELLED_HOLIDAYS = (date(2020, 5, 4), date(2022, 5, 30))
PROCLAIMED_HOLIDAYS = (
    date(2020, 5, 8),
    date(2022, 6, 2),
    date(2022, 6, 3),
    date(2022, 9, 19),
    date(2023, 5, 8),
)


def easter_sunday(year: Column) -> Column:
    """Compute Easter Sunday using Lichtenberg's (1997) form of Gauss's algorithm."""
    century = F.floor(year / 100)
    lunar_year = year % 19
    lunar_shift = 15 + F.floor((3 * century + 3) / 4) - F.floor((8 * century + 13) / 25)
    days_to_full_moon = F.pmod(19 * lunar_year + lunar_shift, F.lit(30))
    correction = F.floor((days_to_full_moon + F.floor(lunar_year / 11)) / 29)
    return F.next_day(
        _make_date(year, 3, 21) + (days_to_full_moon - correction).cast("int"), "SUN"
    )


def holidays_for_years(years: DataFrame) -> DataFrame:
    """Return the holidays in each ``year`` as ``holiday_date``, ``by_rule`` and ``is_official``.

    The rule-based calendar adds the next Monday as a substitute for a weekend holiday. The official
    calendar also adds the Tuesday if that Monday is already a holiday, and applies proclamations.
    Each year has at most 14 rows, so the result can be broadcast for any range of years.
    """
    year = F.col("year")
    holiday_date = F.col("holiday_date")
    easter = F.col("easter")
    christmas = _make_date(year, 12, 25)
    fixed_holidays = [_make_date(year, 1, 1), christmas, _make_date(year, 12, 26)]
    rule_based_holidays = F.array_compact(
        F.array(
            *fixed_holidays,
            *[
                F.when(F.weekday(day) >= 5, F.next_day(day, "MON"))
                for day in fixed_holidays
            ],
            easter - 2,
            easter + 1,
            F.next_day(_make_date(year, 4, 30), "MON"),
            F.next_day(_make_date(year, 5, 24), "MON"),
            F.next_day(_make_date(year, 8, 24), "MON"),
        )
    )
    extra_holidays = F.array_compact(
        F.array(
            F.when(F.weekday(christmas) >= 5, F.next_day(christmas, "TUE")),
            *[F.when(year == day.year, F.lit(day)) for day in PROCLAIMED_HOLIDAYS],
        )
    )
    return (
        years.select("year", easter_sunday(year).alias("easter"))
        .select(rule_based_holidays.alias("rule"), extra_holidays.alias("extra"))
        .select("rule", F.explode(F.array_union("rule", "extra")).alias("holiday_date"))
        .select(
            holiday_date,
            F.array_contains("rule", holiday_date).alias("by_rule"),
            (~holiday_date.isin(*CANCELLED_HOLIDAYS)).alias("is_official"),
        )
    )


def years_between(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one row per ``year`` from ``start`` to ``end``, inclusive."""
    return spark.range(start.year, end.year + 1, numPartitions=1).selectExpr(
        "int(id) AS year"
    )


def years_spanned(rows: DataFrame, time: str) -> DataFrame:
    """Return one row per ``year`` from the earliest to the latest value of the ``time`` column."""
    year_range = rows.agg(
        F.sequence(F.year(F.min(time)), F.year(F.max(time))).alias("years")
    )
    return year_range.select(F.explode("years").alias("year"))


def with_holiday_flag(rows: DataFrame, time: str, years: DataFrame) -> DataFrame:
    """Add ``is_holiday``, true when ``time`` falls on an official holiday in the given ``years``."""
    holidays = holidays_for_years(years).filter("is_official").select("holiday_date")
    return (
        rows.join(
            F.broadcast(holidays),
            truncate_to_day(time) == F.col("holiday_date"),
            "left",
        )
        .withColumn("is_holiday", F.col("holiday_date").isNotNull())
        .drop("holiday_date")
    )


def _make_date(year: Column, month: int, day: int) -> Column:
    return F.make_date(year, F.lit(month), F.lit(day))
