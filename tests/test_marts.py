"""Tests for mart reports on small inputs, checked against hand-calculated values."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from tests.builders import make_df, order, values
from tillhouse.marts import customers, promotions, restaurants, sales
from tillhouse.tables import ORDERS

TICK = timedelta(microseconds=1)


def orders(spark, *rows: tuple):
    """Build orders from tuples of timestamp, total, and optional customer ID (default 1) and overrides."""

    def build_order(order_id, created_at, total, customer_id=1, overrides=None):
        created_at = (
            datetime.fromisoformat(created_at)
            if isinstance(created_at, str)
            else created_at
        )
        return order(
            order_id,
            created_at,
            total and str(total),
            customer_id=customer_id,
            **(overrides or {}),
        )

    return make_df(
        spark,
        ORDERS,
        [build_order(order_id, *row) for order_id, row in enumerate(rows)],
    )


def test_week_spans_year_boundary_and_previous_revenue_is_zero_after_gap(spark):
    rows = [
        ("2024-12-29", 4),
        ("2024-12-31", 10),
        ("2025-01-05", 20, 2),
        ("2025-01-13", 5),
    ]
    trends = sales.sales_trends(orders(spark, *rows, ("2025-01-06", None), (None, 99)))
    columns = [
        "period_start",
        "orders",
        "customers",
        "revenue",
        "previous_revenue",
        "revenue_ratio",
    ]
    assert values(trends.filter("grain = 'week'"), *columns) == [
        (date(2024, 12, 23), 1, 1, 4, 0, None),
        (date(2024, 12, 30), 2, 2, 30, 4, 7.5),
        (date(2025, 1, 13), 1, 1, 5, 0, None),
    ]
    assert values(trends.filter("grain = 'month'"), *columns) == [
        (date(2024, 12, 1), 2, 1, 14, 0, None),
        (date(2025, 1, 1), 2, 2, 25, 14, 25 / 14),
    ]


def test_repeat_rate_uses_inclusive_sixty_day_window(spark):
    first_order_at = datetime(2025, 1, 1, 12)
    promotion = {"promotion_id": 3}
    window_end = first_order_at + timedelta(days=60)
    rows = [
        (first_order_at, 10, 1, promotion),
        (window_end, 7, 1),
        (first_order_at - TICK, 10, 2, promotion),
        (window_end, 8, 2),
        (first_order_at, 10, 3, {"promotion_id": 0}),
        (first_order_at, 10, 3, promotion),
        (first_order_at + TICK, 10, 4),
    ]
    columns = ["with_promotion", "new_customers", "repeat_rate", "follow_up_revenue"]
    assert values(promotions.repeat_rate(orders(spark, *rows)), *columns) == [
        (False, 1, 0, 0),
        (True, 2, 0.5, 7),
    ]


def test_tied_values_get_equal_rfm_scores(spark):
    rows = [("2025-03-10", 10, customer_id) for customer_id in (1, 2, 3)]
    rows += [("2025-03-01 23:59", 5, 4), ("2025-03-11", 15, 5), ("2025-01-01", 15, 5)]
    columns = ["customer_id", "recency_days", "r_score", "f_score", "m_score"]
    assert values(customers.rfm_scores(orders(spark, *rows)), *columns) == [
        *[(customer_id, 1, 2, 1, 2) for customer_id in (1, 2, 3)],
        (4, 10, 1, 1, 1),
        (5, 0, 5, 5, 5),
    ]


def test_cohorts_count_calendar_months_per_restaurant(spark):
    rows = [
        ("2024-12-31", 10),
        ("2025-01-01", 3),
        ("2025-01-30", 4),
        ("2024-12-01", 20, 2),
    ]
    rows += [("2025-03-01", 6, 2), ("2025-03-01", 9, 2, {"restaurant_id": 2})]
    columns = [
        "restaurant_id",
        "cohort_month",
        "months_since",
        "cohort_size",
        "revenue",
        "retention",
    ]
    assert values(customers.cohorts(orders(spark, *rows)), *columns) == [
        (1, date(2024, 12, 1), 0, 2, 30, 1),
        (1, date(2024, 12, 1), 1, 2, 7, 0.5),
        (1, date(2024, 12, 1), 3, 2, 6, 0.5),
        (2, date(2025, 3, 1), 0, 1, 9, 1),
    ]


def test_holiday_baseline_uses_same_weekday_of_previous_four_weeks(spark):
    """In 2025 Easter Monday was 21 April, and the May holiday two weeks later."""
    rows = [
        ("2025-04-21", 8),
        ("2025-04-28", 12),
        ("2025-04-29", 99),
        ("2025-05-05", 30),
    ]
    columns = [
        "holiday_date",
        "orders",
        "revenue",
        "usual_orders",
        "usual_revenue",
        "order_ratio",
    ]
    assert values(sales.holiday_uplift(orders(spark, *rows)), *columns) == [
        (date(2025, 4, 21), 1, 8, 0, 0, None),
        (date(2025, 5, 5), 1, 30, 0.5, 5, 2),
    ]


def test_rolling_revenue_windows_count_days_not_rows(spark):
    days = [
        "2024-01-04",
        "2024-12-05",
        "2024-12-06",
        "2024-12-26",
        "2024-12-27",
        "2025-01-02",
    ]
    rolling = restaurants.rolling_revenue(
        orders(spark, *zip(days, [1, 2, 4, 8, 16, 32]))
    )
    columns = [
        "revenue_7d",
        "revenue_28d",
        "month_to_date",
        "year_to_date",
        "revenue_year_ago",
    ]
    assert values(rolling, "day", *columns)[-2:] == [
        (date(2024, 12, 27), 24, 30, 30, 31, 0),
        (date(2025, 1, 2), 48, 60, 32, 32, 1),
    ]
