"""Tests for holiday dates and the date range of the calendar dimension."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from dateutil.easter import easter
from pyspark.sql import functions as F

from tests.builders import NOW, make_df, order, values
from tillhouse.operators.calendar import (
    TimeBounds,
    DateSpan,
    build_calendar_rows,
    initial_span,
    find_missing_spans,
)
from tillhouse.operators.holidays import easter_sunday, holidays_for_years
from tillhouse.plans.dimensions import extend_calendar
from tillhouse.tables import DIM_DATETIME, ORDERS

YEAR_AHEAD = date(2026, 7, 1)


def test_easter_sunday_matches_dateutil(spark):
    years_df = spark.range(1583, 4100).selectExpr("int(id) AS year")
    actual = values(
        years_df.select("year", easter_sunday(F.col("year")).alias("easter"))
    )
    assert actual == [(year, easter(year)) for year in range(1583, 4100)]


@pytest.mark.parametrize(
    "year, days",
    [
        (2020, "01-01 04-10 04-13 05-08 05-25 08-31 12-25 12-26 12-28"),
        (2021, "01-01 04-02 04-05 05-03 05-31 08-30 12-25 12-26 12-27 12-28"),
        (
            2022,
            "01-01 01-03 04-15 04-18 05-02 06-02 06-03 08-29 09-19 12-25 12-26 12-27",
        ),
        (2023, "01-01 01-02 04-07 04-10 05-01 05-08 05-29 08-28 12-25 12-26"),
    ],
)
def test_official_holidays(spark, year, days):
    official_df = holidays_for_years(make_df(spark, "year int", [(year,)])).filter(
        "is_official"
    )
    assert (
        " ".join(f"{day:%m-%d}" for (day,) in values(official_df, "holiday_date"))
        == days
    )


def test_initial_span_pads_order_date_range():
    assert initial_span(None, NOW) == (date(2020, 1, 1), YEAR_AHEAD, "initial")
    order_bounds = TimeBounds(datetime(2019, 10, 15), datetime(2026, 6, 20))
    assert initial_span(order_bounds, NOW) == (
        date(2019, 10, 1),
        date(2026, 7, 20),
        "initial",
    )


def test_calendar_extends_only_when_fewer_than_30_days_remain():
    start = datetime(2020, 1, 1)
    assert (
        find_missing_spans(TimeBounds(start, datetime(2025, 7, 31, 23)), None, NOW)
        == []
    )
    assert find_missing_spans(
        TimeBounds(start, datetime(2025, 7, 30, 23)), None, NOW
    ) == [(date(2025, 7, 31), YEAR_AHEAD, "future")]


def test_orders_extend_empty_calendar_at_both_ends():
    assert find_missing_spans(
        None, TimeBounds(datetime(2019, 12, 31), datetime(2026, 7, 2)), NOW
    ) == [
        (date(2020, 1, 1), YEAR_AHEAD, "initial"),
        (date(2019, 12, 1), date(2019, 12, 31), "orders"),
        (date(2026, 7, 2), date(2026, 8, 1), "orders"),
    ]


def test_extend_calendar_preserves_grain_without_gaps(spark, warehouse):
    existing_span = DateSpan(date(2020, 1, 3), date(2020, 3, 1), "stored")
    warehouse.append(
        DIM_DATETIME, build_calendar_rows(spark, existing_span, grain_minutes=15)
    )
    orders_df = make_df(spark, ORDERS, [order(1, datetime(2020, 3, 2))])
    now = datetime(2020, 1, 10)

    added_df = extend_calendar(warehouse, orders_df, now)
    assert values(added_df.groupBy("reason").count()) == [
        ("history", 2 * 96),
        ("orders", 31 * 96),
    ]
    assert extend_calendar(warehouse, orders_df, now).isEmpty()
    keys = values(warehouse.read(DIM_DATETIME), "datetime_key")
    assert len(keys) == len(set(keys)) == 92 * 96


def test_grain_must_divide_an_hour(spark):
    with pytest.raises(ValueError, match="divide an hour"):
        build_calendar_rows(spark, initial_span(None, NOW), grain_minutes=25)
