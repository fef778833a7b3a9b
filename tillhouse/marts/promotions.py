"""Promotion marts: discount cost, revenue and rule violations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide, sum_money, sum_or_zero
from tillhouse.functions.orders import has_promotion_id, order_sort_key, filter_sales
from tillhouse.functions.times import hours
from tillhouse.operators.lookup import lookup
from tillhouse.operators.merge import first_per_key
from tillhouse.sources.scratch import materialize


def effectiveness(orders: DataFrame, promotions: DataFrame) -> DataFrame:
    """Compare each promotion's orders at a restaurant with its non-promotional baseline."""
    promotion_names = promotions.filter(has_promotion_id()).selectExpr(
        "promotion_id", "name AS promotion_name", "true AS is_promoted"
    )
    totals = materialize(
        filter_sales(orders)
        .groupBy("restaurant_id", "promotion_id")
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct(F.when(has_promotion_id(), F.col("customer_id"))).alias(
                "customers"
            ),
            sum_money("total").alias("revenue"),
            sum_money("discount").alias("discount"),
        )
    )
    usage = lookup(totals, promotion_names, "promotion_id", "restaurant_id")
    baselines = (
        usage.filter("is_promoted IS NULL")
        .groupBy("restaurant_id")
        .agg(
            safe_divide(sum_money("revenue"), F.sum("orders")).alias(
                "baseline_avg_value"
            )
        )
    )
    avg_order_value = safe_divide("revenue", "orders")
    return (
        usage.filter("is_promoted")
        .transform(lookup, baselines, "restaurant_id", "promotion_id", like=totals)
        .select(
            "restaurant_id",
            "promotion_id",
            "promotion_name",
            "orders",
            "customers",
            "revenue",
            "discount",
            avg_order_value.alias("avg_order_value"),
            "baseline_avg_value",
            safe_divide(avg_order_value, "baseline_avg_value").alias("value_ratio"),
        )
    )


def usage_by_promotion_type(promotions: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate usage and cost by promotion type, benefit type and discount type."""
    usage = (
        filter_sales(orders)
        .groupBy("promotion_id")
        .agg(
            F.count("*").alias("orders"),
            sum_money("total").alias("revenue"),
            sum_money("discount").alias("discount"),
        )
    )
    return (
        promotions.filter(has_promotion_id())
        .join(usage, "promotion_id", "left")
        .groupBy("promotion_type", "benefit_type", "discount_type")
        .agg(
            F.count("*").alias("promotions"),
            F.count("orders").alias("used_promotions"),
            sum_or_zero("orders").alias("orders"),
            sum_money("revenue").alias("revenue"),
            sum_money("discount").alias("discount"),
        )
        .withColumn("discount_per_order", safe_divide("discount", "orders"))
    )


def rule_violations(orders: DataFrame, promotions: DataFrame) -> DataFrame:
    """Return one row per order and violated promotion rule."""
    sales = filter_sales(orders)
    promo_sales = sales.filter(has_promotion_id())
    customer_key = ["customer_id", "restaurant_id"]
    redemption_key = ["customer_id", "promotion_id"]
    first_orders = sales.groupBy(customer_key).agg(
        F.min(order_sort_key()).alias("first_visit")
    )
    first_redemptions = promo_sales.groupBy(redemption_key).agg(
        F.min(order_sort_key()).alias("first_use")
    )
    rules = promotions.select(
        "promotion_id", "min_sub_total", "only_first_order", "once_per_customer"
    )
    return (
        lookup(promo_sales, rules, "promotion_id", "order_id", "inner")
        .transform(lookup, first_orders, customer_key, "order_id", like=promo_sales)
        .transform(
            lookup, first_redemptions, redemption_key, "order_id", like=promo_sales
        )
        .selectExpr(
            "order_id",
            """stack(
                3,
                'below_minimum', sub_total < min_sub_total,
                'not_first_order', only_first_order AND order_id <> first_visit.order_id,
                'repeated_use', once_per_customer AND order_id <> first_use.order_id
            ) AS (rule, is_broken)""",
            "restaurant_id",
            "customer_id",
            "promotion_id",
            "discount",
        )
        .filter("is_broken")
        .drop("is_broken")
    )


def repeat_rate(orders: DataFrame, follow_up_days: int = 60) -> DataFrame:
    """Compute the repeat purchase rate after first orders with and without a promotion.

    First orders too recent to have a complete follow-up period are excluded.
    """
    sales = filter_sales(orders)
    follow_up_period = hours(24 * follow_up_days)
    customer_key = ["restaurant_id", "customer_id"]
    candidates = sales.select(
        *customer_key,
        F.col("creation_date").alias("first_date"),
        F.col("order_id").alias("first_id"),
        has_promotion_id().alias("with_promotion"),
    )
    first_orders = first_per_key(
        candidates, customer_key, ["first_date", "first_id"]
    ).filter(
        sales.agg(F.max("creation_date")).scalar() - F.col("first_date")
        >= follow_up_period
    )
    time_since_first_order = F.col("creation_date") - F.col("first_date")
    is_repeat_order = F.col("creation_date") > F.col("first_date")
    return (
        lookup(sales, first_orders, customer_key, "order_id", "inner")
        .filter(time_since_first_order <= follow_up_period)
        .groupBy("restaurant_id", "with_promotion", "customer_id")
        .agg(
            F.bool_or(is_repeat_order).alias("returned"),
            sum_money("total", where=is_repeat_order).alias("revenue"),
        )
        .groupBy("restaurant_id", "with_promotion")
        .agg(
            F.count("*").alias("new_customers"),
            F.count_if("returned").alias("returned_customers"),
            safe_divide(F.count_if("returned"), F.count("*")).alias("repeat_rate"),
            sum_money("revenue").alias("follow_up_revenue"),
        )
    )
