"""Restaurant performance marts: rankings, daily time series, delivery and reviews.

All window functions run on daily aggregates per restaurant, never on order-level rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.codes import DELIVERY, MAX_RATING, MIN_RATING, PICKUP
from tillhouse.functions.customers import UNKNOWN_DISTRICT, postal_district
from tillhouse.functions.money import safe_divide, sum_money, sum_money_over
from tillhouse.functions.orders import has_written_review, filter_sales
from tillhouse.functions.times import truncate_to_month
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ordering import count_rows_below
from tillhouse.operators.restaurant_metrics import (
    RESTAURANT_DAY_KEY,
    compute_daily_metrics,
)
from tillhouse.sources.scratch import materialize

STAR_COLUMNS = {
    "one_star": 1,
    "two_star": 2,
    "three_star": 3,
    "four_star": 4,
    "five_star": 5,
}


def performance(restaurants: DataFrame, orders: DataFrame) -> DataFrame:
    """Return order volume, order value, peak-hour load, rating and revenue rank per restaurant."""
    totals = (
        compute_daily_metrics(filter_sales(orders))
        .groupBy("restaurant_id")
        .agg(
            F.sum("total_orders").alias("orders"),
            sum_money("total_revenue").alias("revenue"),
            F.count("*").alias("active_days"),
            F.avg("total_orders").alias("avg_daily_orders"),
            safe_divide(sum_money("total_revenue"), F.sum("total_orders")).alias(
                "avg_order_value"
            ),
            F.max("peak_hour_orders").alias("peak_hour_capacity"),
            safe_divide(F.sum("rating_sum"), F.sum("daily_reviews_count")).alias(
                "avg_rating"
            ),
        )
    )
    zero_fill_columns = [
        name for name in totals.columns if name not in ("restaurant_id", "avg_rating")
    ]
    metrics = materialize(
        restaurants.select("restaurant_id", "name")
        .join(totals, "restaurant_id", "left")
        .fillna(0, zero_fill_columns)
    ).withColumn("descending", 0 - F.col("revenue"))
    ranks = count_rows_below(metrics, "descending").selectExpr(
        "descending", "below + 1 AS revenue_rank"
    )
    return lookup(metrics, ranks, "descending", "restaurant_id").drop("descending")


def gap_filled_daily_sales(orders: DataFrame) -> DataFrame:
    """Return daily sales from each restaurant's first to last sale, zero-filling missing days."""
    next_day = F.lead("day").over(Window.partitionBy("restaurant_id").orderBy("day"))
    return (
        compute_daily_metrics(filter_sales(orders))
        .withColumn("idle_days", F.zeroifnull(F.date_diff(next_day, "day") - 1))
        .withColumn("step", F.expr("explode(sequence(0, idle_days))"))
        .selectExpr(
            "restaurant_id",
            "day + step AS day",
            "if(step = 0, total_orders, 0) AS total_orders",
            "if(step = 0, total_revenue, 0) AS total_revenue",
            "if(step = 0, avg_order_value, 0) AS avg_order_value",
            "if(step = 0, peak_hour, NULL) AS peak_hour",
            "if(step = 0, peak_hour_orders, 0) AS peak_hour_orders",
        )
    )


def rolling_revenue(orders: DataFrame) -> DataFrame:
    """Return daily revenue per restaurant with rolling, period-to-date and prior-year values."""
    daily_revenue = (
        filter_sales(orders)
        .groupBy(RESTAURANT_DAY_KEY)
        .agg(sum_money("total").alias("revenue"))
    )
    date_window = Window.partitionBy("restaurant_id").orderBy(F.unix_date("day"))
    windows = {
        "revenue_7d": date_window.rangeBetween(-6, 0),
        "revenue_28d": date_window.rangeBetween(-27, 0),
        "month_to_date": Window.partitionBy(
            "restaurant_id", truncate_to_month("day")
        ).orderBy("day"),
        "year_to_date": Window.partitionBy("restaurant_id", F.year("day")).orderBy(
            "day"
        ),
        # Look back 52 weeks so that weekdays align.
        "revenue_year_ago": date_window.rangeBetween(-364, -364),
    }
    # Repartition by restaurant so that all five windows share one shuffle.
    return daily_revenue.repartition("restaurant_id").withColumns(
        {name: sum_money_over("revenue", window) for name, window in windows.items()}
    )


def delivery_and_pickup(orders: DataFrame) -> DataFrame:
    """Compare delivery and pickup sales by restaurant and month."""
    is_delivery = F.col("delivery_type").eqNullSafe(DELIVERY)
    is_pickup = F.col("delivery_type").eqNullSafe(PICKUP)
    return (
        filter_sales(orders)
        .groupBy("restaurant_id", truncate_to_month("day").alias("month_start"))
        .agg(
            F.count_if(is_delivery).alias("delivery_orders"),
            F.count_if(is_pickup).alias("pickup_orders"),
            F.count_if(~is_delivery & ~is_pickup).alias("other_orders"),
            sum_money("total", where=is_delivery).alias("delivery_revenue"),
            sum_money("total", where=is_pickup).alias("pickup_revenue"),
            sum_money("delivery_fee", where=is_delivery).alias("delivery_fees"),
        )
        .withColumns(
            {
                "delivery_avg_value": safe_divide(
                    "delivery_revenue", "delivery_orders"
                ),
                "pickup_avg_value": safe_divide("pickup_revenue", "pickup_orders"),
                "delivery_share": F.expr(
                    "delivery_orders / (delivery_orders + pickup_orders + other_orders)"
                ),
            }
        )
    )


def delivery_areas(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Aggregate delivery orders, customers, revenue and fees by restaurant and postal district."""
    districts = addresses.select(
        "address_id", postal_district("postal_code").alias("district")
    )
    deliveries = filter_sales(orders).filter(F.col("delivery_type") == DELIVERY)
    return (
        lookup(deliveries, districts, "address_id", "order_id")
        .fillna({"district": UNKNOWN_DISTRICT})
        .groupBy("restaurant_id", "district")
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            sum_money("total").alias("revenue"),
            safe_divide(sum_money("delivery_fee"), F.count("delivery_fee")).alias(
                "avg_delivery_fee"
            ),
        )
    )


def monthly_reviews(orders: DataFrame) -> DataFrame:
    """Aggregate ratings and written review counts by restaurant and month."""
    rating = F.col("review_rating")
    return (
        filter_sales(orders)
        .groupBy("restaurant_id", truncate_to_month("day").alias("month_start"))
        .agg(
            F.count("*").alias("orders"),
            F.count(rating).alias("reviews"),
            F.avg(rating).alias("avg_rating"),
            *[
                F.count_if(rating == stars).alias(name)
                for name, stars in STAR_COLUMNS.items()
            ],
            F.count_if(~rating.between(MIN_RATING, MAX_RATING)).alias("out_of_range"),
            F.count_if(has_written_review()).alias("written_reviews"),
        )
    )
