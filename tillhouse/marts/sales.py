"""Sales over time: trends, subtotals, trading periods and holidays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide, sum_money
from tillhouse.functions.orders import filter_sales
from tillhouse.functions.times import truncate_to_day, day_of_week
from tillhouse.functions.trading_hours import trading_periods
from tillhouse.operators.holidays import (
    holidays_for_years,
    with_holiday_flag,
    years_spanned,
)


def sales_trends(orders: DataFrame) -> DataFrame:
    """Compare each restaurant's daily, weekly and monthly sales with the prior calendar period."""
    period_sales = (
        filter_sales(orders)
        .selectExpr(
            "restaurant_id",
            "customer_id",
            "total",
            "stack(3, 'day', day, 'week', trunc(day, 'week'), 'month', trunc(day, 'month'))"
            " AS (grain, period_start)",
        )
        .groupBy("restaurant_id", "grain", "period_start")
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            sum_money("total").alias("revenue"),
        )
    )
    period_window = Window.partitionBy("restaurant_id", "grain").orderBy("period_start")
    previous_start = F.expr(
        "if(grain = 'day', period_start - 1, trunc(period_start - 1, grain))"
    )
    is_consecutive = F.lag("period_start").over(period_window) == previous_start
    return (
        period_sales.withColumn("avg_order_value", safe_divide("revenue", "orders"))
        .withColumn(
            "previous_revenue",
            F.when(is_consecutive, F.lag("revenue").over(period_window)).otherwise(0),
        )
        .withColumn("revenue_ratio", safe_divide("revenue", "previous_revenue"))
    )


def sales_rollup(orders: DataFrame) -> DataFrame:
    """Roll up sales by month, quarter, year and all time, per restaurant and overall."""
    # Pre-aggregate by customer and month, since the grouping sets expand each row eightfold.
    customer_months = (
        filter_sales(orders)
        .groupBy(
            "restaurant_id",
            "customer_id",
            F.year("day").alias("year"),
            F.quarter("day").alias("quarter"),
            F.month("day").alias("month"),
        )
        .agg(
            F.count("*").alias("orders"),
            sum_money("total").alias("revenue"),
            sum_money("discount").alias("discount"),
        )
    )
    periods = ["year", "quarter", "month"]
    grouping_sets = [
        scope + periods[:depth]
        for scope in (["restaurant_id"], [])
        for depth in range(4)
    ]
    return (
        customer_months.groupingSets(grouping_sets, "restaurant_id", *periods)
        .agg(
            F.sum("orders").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            sum_money("revenue").alias("revenue"),
            sum_money("discount").alias("discount"),
        )
        .selectExpr(
            "restaurant_id",
            """CASE
                WHEN year IS NULL THEN 'all'
                WHEN quarter IS NULL THEN 'year'
                WHEN month IS NULL THEN 'quarter'
                ELSE 'month'
            END AS level""",
            *periods,
            "orders",
            "customers",
            "revenue",
            "discount",
        )
    )


def sales_by_trading_period(orders: DataFrame) -> DataFrame:
    """Aggregate sales by restaurant, day part, peak hour, business hour, weekend and holiday."""
    sales = filter_sales(orders)
    periods = trading_periods("creation_date")
    restaurant_order_count = F.sum("orders").over(Window.partitionBy("restaurant_id"))
    return (
        with_holiday_flag(sales, "day", years_spanned(sales, "day"))
        .withColumns(periods)
        .groupBy("restaurant_id", *periods, "is_holiday")
        .agg(F.count("*").alias("orders"), sum_money("total").alias("revenue"))
        .withColumn("avg_order_value", safe_divide("revenue", "orders"))
        .withColumn("order_share", safe_divide("orders", restaurant_order_count))
    )


def weekly_demand(orders: DataFrame, slot_minutes: int = 15) -> DataFrame:
    """Aggregate orders by restaurant, weekday and time slot, including the single-date maximum."""
    minute = F.hour("creation_date") * 60 + F.minute("creation_date")
    daily_slots = (
        filter_sales(orders)
        .groupBy(
            "restaurant_id", "day", (minute - minute % slot_minutes).alias("start")
        )
        .agg(F.count("*").alias("orders"), sum_money("total").alias("revenue"))
    )
    slot = F.expr("format_string('%02d:%02d', start DIV 60, start % 60) AS slot")
    return daily_slots.groupBy(
        "restaurant_id", day_of_week("day").alias("day_of_week"), slot
    ).agg(
        F.sum("orders").alias("orders"),
        sum_money("revenue").alias("revenue"),
        F.count("*").alias("active_dates"),
        F.max("orders").alias("max_orders"),
    )


def holiday_orders(orders: DataFrame) -> DataFrame:
    """Count orders on each bank holiday in the years that the orders span."""
    daily_orders = orders.groupBy(
        truncate_to_day("creation_date").alias("holiday_date")
    ).agg(F.count("*").alias("orders"))
    holidays = holidays_for_years(years_spanned(orders, "creation_date"))
    return holidays.join(daily_orders, "holiday_date", "left").fillna({"orders": 0})


def holiday_uplift(orders: DataFrame, weeks: int = 4) -> DataFrame:
    """Compare each restaurant's sales on recurring bank holidays with a baseline.

    The baseline is the average for the same weekday over the preceding ``weeks``.
    """
    sales = filter_sales(orders)
    date_range = sales.agg(F.array(F.min("day"), F.max("day"))).scalar()
    holidays = holidays_for_years(years_spanned(sales, "day")).filter(
        F.col("by_rule") & F.col("holiday_date").between(date_range[0], date_range[1])
    )
    # Safe to broadcast: a few dozen rows per year, regardless of order volume.
    comparison_days = holidays.selectExpr(
        "holiday_date", f"explode(sequence(0, {weeks:d})) AS weeks_before"
    ).selectExpr("holiday_date", "holiday_date - 7 * weeks_before AS day")
    is_holiday = F.col("day") == F.col("holiday_date")
    return (
        sales.join(F.broadcast(comparison_days), "day")
        .groupBy("restaurant_id", "holiday_date")
        .agg(
            F.count_if(is_holiday).alias("orders"),
            sum_money("total", where=is_holiday).alias("revenue"),
            safe_divide(F.count_if(~is_holiday), F.lit(weeks)).alias("usual_orders"),
            safe_divide(sum_money("total", where=~is_holiday), F.lit(weeks)).alias(
                "usual_revenue"
            ),
        )
        .withColumn("order_ratio", safe_divide("orders", "usual_orders"))
    )
