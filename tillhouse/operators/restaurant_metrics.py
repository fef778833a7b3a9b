"""Daily restaurant metrics.

To avoid skew, sales of high-volume restaurants are pre-aggregated by hour before repartitioning by
restaurant. Downstream row counts are then bounded by the date range, regardless of order volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.codes import DELIVERY, PAYMENT_MIX, PICKUP
from tillhouse.functions.money import safe_divide, sum_money, sum_or_zero
from tillhouse.functions.times import midnight_key
from tillhouse.functions.trading_hours import ORDER_BANDS, is_in_periods
from tillhouse.operators.lookup import hot_key_test

RESTAURANT_DAY_KEY = ["restaurant_id", "day"]
DAY_METRIC_INPUTS = [
    *RESTAURANT_DAY_KEY,
    "order_id",
    "creation_date",
    "delivery_type",
    "promotion_id",
    "discount",
    "total",
    "review_rating",
]


def restaurant_days(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute all metrics per restaurant and day. ``sales`` must contain the full history."""
    is_hot = hot_key_test(sales, "restaurant_id")
    unskewed_sales = sales if is_hot is None else sales.filter(~is_hot)
    days = with_cumulative_rating(
        compute_daily_metrics(unskewed_sales, payments, may_be_busy=False)
    )
    if is_hot is None:
        return days
    return days.union(
        with_cumulative_rating(compute_daily_metrics(sales.filter(is_hot), payments))
    )


def compute_daily_metrics(
    sales: DataFrame, payments: DataFrame | None = None, may_be_busy: bool = True
) -> DataFrame:
    """Compute non-cumulative daily metrics, including the payment mix if ``payments`` is given.

    If ``may_be_busy`` is False, sales are partitioned by restaurant up front. This saves a shuffle
    but sends all of a restaurant's sales to one task.
    """
    # Derive these before shuffling; they are much smaller than the timestamp and id they replace.
    sales = sales.withColumns(
        {
            "hour": F.hour("creation_date"),
            "at_midnight": F.expr("creation_date = CAST(day AS timestamp_ntz)"),
            "is_promoted": F.isnotnull("promotion_id"),
        }
    )
    at_midnight = F.col("at_midnight")
    amount_aggs = {
        "total_revenue": sum_money("total"),
        "total_discount_amount": sum_money("discount"),
    }
    count_aggs = {
        "total_orders": F.count("*"),
        "delivery_orders": F.count_if(F.col("delivery_type") == DELIVERY),
        "pickup_orders": F.count_if(F.col("delivery_type") == PICKUP),
        "orders_with_promotion": F.count_if("is_promoted"),
        "daily_reviews_count": F.count("review_rating"),
        "rating_sum": sum_or_zero("review_rating"),
        "midnight_reviews": F.count(F.when(at_midnight, F.col("review_rating"))),
        "midnight_rating_sum": sum_or_zero("review_rating", where=at_midnight),
    }
    if payments is not None:
        sales = sales.join(_payment_mix(payments).hint("merge"), "order_id", "left")
        count_aggs |= {name: sum_or_zero(name) for name in PAYMENT_MIX}
    if not may_be_busy:
        sales = sales.repartition("restaurant_id")
    hourly_metrics = sales.groupBy(*RESTAURANT_DAY_KEY, "hour").agg(
        *[expr.alias(name) for name, expr in (amount_aggs | count_aggs).items()]
    )
    band_aggs = [
        sum_or_zero("total_orders", where=is_in_periods("hour", band)).alias(name)
        for name, band in ORDER_BANDS.items()
    ]
    peak_hour_sort_key = F.expr("total_orders * 24 - hour")
    # Partition by restaurant so downstream per-restaurant operations avoid another shuffle.
    by_restaurant = (
        hourly_metrics.repartition("restaurant_id") if may_be_busy else hourly_metrics
    )
    days = by_restaurant.groupBy(RESTAURANT_DAY_KEY).agg(
        *[sum_money(name).alias(name) for name in amount_aggs],
        *[F.expr(f"sum({name}) AS {name}") for name in count_aggs],
        *band_aggs,
        F.max_by("hour", peak_hour_sort_key).alias("peak_hour"),
        F.max("total_orders").alias("peak_hour_orders"),
    )
    return days.withColumns(
        {
            "datetime_key": midnight_key("day"),
            "avg_order_value": safe_divide("total_revenue", "total_orders"),
            "daily_avg_rating": F.zeroifnull(
                safe_divide("rating_sum", "daily_reviews_count")
            ),
        }
    )


def with_cumulative_rating(
    days: DataFrame, include_day: bool = False, whole_stars: bool = False
) -> DataFrame:
    """Add each restaurant's cumulative average rating as of 00:00 each day, or 0 if it had none.

    ``include_day`` also counts the rest of the day. ``whole_stars`` truncates to a whole number.
    """
    prior_days = (
        Window.partitionBy("restaurant_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def running_sum(daily_col: str, midnight_col: str) -> Column:
        return F.zeroifnull(F.sum(daily_col).over(prior_days)) + F.col(
            daily_col if include_day else midnight_col
        )

    rating_sum = running_sum("rating_sum", "midnight_rating_sum")
    mean = F.zeroifnull(
        safe_divide(rating_sum, running_sum("daily_reviews_count", "midnight_reviews"))
    )
    return days.withColumn(
        "cumulative_avg_rating",
        mean.cast("bigint").cast("double") if whole_stars else mean,
    )


def _payment_mix(payments: DataFrame) -> DataFrame:
    """Count payments by method, returning one row per order to avoid join fan-out."""
    method_type = F.col("payment_method_type")
    counts = [
        F.count_if(method_type == code).alias(name)
        for name, code in PAYMENT_MIX.items()
    ]
    return (
        payments.filter(method_type.isin(*PAYMENT_MIX.values()))
        .groupBy("order_id")
        .agg(*counts)
    )
