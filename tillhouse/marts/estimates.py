"""Sketch-based approximations of metrics that would need a full shuffle to compute exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.orders import filter_sales
from tillhouse.functions.times import truncate_to_month
from tillhouse.tables import COUNT, DATE, ID, Table

# 2**14 HyperLogLog registers: at most about 16 kB per sketch, for a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

CUSTOMER_SKETCHES = Table(
    "daily_customer_sketches",
    ["restaurant_id", "day"],
    {"restaurant_id": ID, "day": DATE, "orders": COUNT, "sketch": "binary"},
)


def daily_sketches(orders: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of customers for each restaurant and day."""
    return (
        filter_sales(orders)
        .groupBy(CUSTOMER_SKETCHES.key)
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
        )
    )


def active_customers(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct customers over each trailing window in ``window_days``.

    Rows with a null ``restaurant_id`` cover all restaurants.
    """
    overall_sketches = sketches.groupBy("day").agg(
        F.sum("orders").alias("orders"), F.hll_union_agg("sketch").alias("sketch")
    )
    date_window = Window.partitionBy("restaurant_id").orderBy(F.unix_date("day"))
    trailing_sketches = {
        days: F.hll_union_agg("sketch").over(date_window.rangeBetween(1 - days, 0))
        for days in window_days
    }
    return sketches.unionByName(overall_sketches, allowMissingColumns=True).select(
        *CUSTOMER_SKETCHES.key,
        "orders",
        *[
            F.hll_sketch_estimate(sketch).alias(f"customers_{days}d")
            for days, sketch in trailing_sketches.items()
        ],
    )


def order_value_percentiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of order totals per restaurant and month.

    Rows with a null ``restaurant_id`` cover all restaurants.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(
        F.col("total").cast("double"), quantiles, PERCENTILE_ACCURACY
    )
    group_cols = ["restaurant_id", "month_start"]
    return (
        filter_sales(orders)
        .withColumn("month_start", truncate_to_month("day"))
        .groupingSets([group_cols, ["month_start"]], *group_cols)
        .agg(F.count("*").alias("orders"), estimates.alias("estimates"))
        .selectExpr(
            *group_cols,
            "orders",
            *[
                f"estimates[{i}] AS p{percentile}"
                for i, percentile in enumerate(percentiles)
            ],
        )
    )
