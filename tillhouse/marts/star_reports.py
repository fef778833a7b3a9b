"""Reports that read only the star schema, joining facts to dimensions on surrogate keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_money, sum_or_zero
from tillhouse.operators.lookup import HotKeySample, lookup
from tillhouse.tables import (
    DIM_CUSTOMER,
    DIM_DATETIME,
    DIM_PAYMENT_METHOD,
    DIM_RESTAURANT,
    FACT_CUSTOMER_METRICS,
    FACT_ORDERS,
    FACT_PAYMENTS,
    Table,
)

TableReader = Callable[[Table], DataFrame]


def monthly_sales(read_table: TableReader) -> DataFrame:
    """Aggregate orders, customers, revenue and payments by restaurant, month and customer segment.

    Payments are pre-aggregated per order to avoid join fan-out.
    """
    methods = read_table(DIM_PAYMENT_METHOD).select("payment_method_key", "is_cash")
    payment_totals = (
        lookup(
            read_table(FACT_PAYMENTS),
            methods,
            "payment_method_key",
            "payment_key",
            "inner",
        )
        .groupBy("order_key")
        .agg(
            F.count("*").alias("payments"),
            sum_money("total_amount").alias("payment_amount"),
            sum_money("total_amount", where=F.col("is_cash")).alias("cash_amount"),
        )
    )
    orders = read_table(FACT_ORDERS)
    hot_key_sample = HotKeySample(orders, "customer_key", "datetime_key")
    customers = read_table(DIM_CUSTOMER).select(
        "customer_key", "customer_id", "customer_segment"
    )
    months = read_table(DIM_DATETIME).select("datetime_key", "year_month")
    measures = {
        "orders": F.count("*"),
        "customers": F.count_distinct("customer_id"),
        "revenue": sum_money("total"),
        "promotion_orders": F.count("promotion_key"),
        "payments": sum_or_zero("payments"),
        "payment_amount": sum_money("payment_amount"),
        "cash_amount": sum_money("cash_amount"),
    }
    return (
        orders.join(payment_totals, "order_key", "left")
        .transform(
            lookup, customers, "customer_key", "order_key", "inner", hot_key_sample
        )
        .transform(lookup, months, "datetime_key", "order_key", "inner", hot_key_sample)
        .groupBy("restaurant_key", "year_month", "customer_segment")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .join(read_table(DIM_RESTAURANT), "restaurant_key")
        .select(
            "restaurant_id",
            "year_month",
            "customer_segment",
            "restaurant_name",
            *measures,
        )
    )


def reconcile_sales(report: DataFrame, control_totals: DataFrame) -> DataFrame:
    """Reconcile the `monthly_sales` report against the control totals.

    Returns four rows, one per ``measure``, with its ``reported`` and ``control`` values. They
    differ only if a fact's foreign key has no matching dimension row.
    """
    reported = report.agg(
        *[
            sum_or_zero(name).cast("double").alias(name)
            for name in ("orders", "payments")
        ],
        *[sum_money(name).alias(name) for name in ("revenue", "payment_amount")],
    ).unpivot([], None, "measure", "reported")

    def get_control_totals(
        fact: Table, count_measure: str, amount_measure: str
    ) -> DataFrame:
        return control_totals.filter(F.col("table_name") == fact.name).selectExpr(
            f"stack(2, '{count_measure}', double(row_count), '{amount_measure}', amount) AS (measure, control)"
        )

    order_controls = get_control_totals(FACT_ORDERS, "orders", "revenue")
    payment_controls = get_control_totals(FACT_PAYMENTS, "payments", "payment_amount")
    return reported.join(order_controls.union(payment_controls), "measure")


def reorder_curve(read_table: TableReader) -> DataFrame:
    """Compute reorder rate and median days between orders by restaurant and customer order number.

    Rows are grouped by business key, so facts with no matching dimension row are included. The
    median's aggregation buffer holds one count per distinct gap length, regardless of group size.
    """
    metrics = read_table(FACT_CUSTOMER_METRICS).withColumnRenamed(
        "running_order_count", "order_number"
    )
    last_order_numbers = metrics.groupBy("customer_id").agg(
        F.max("order_number").alias("last_number")
    )
    restaurant_names = read_table(DIM_RESTAURANT).select(
        "restaurant_key", "restaurant_name"
    )
    reorder_stats = (
        lookup(metrics, last_order_numbers, "customer_id", "order_id", "inner")
        .groupBy("restaurant_id", "order_number")
        .agg(
            F.max("restaurant_key").alias("restaurant_key"),
            F.count("*").alias("orders"),
            F.count_if(F.col("order_number") < F.col("last_number")).alias("followed"),
            F.median("days_since_last_order").alias("median_gap_days"),
            sum_money("running_total_spend").alias("spend"),
        )
    )
    return lookup(
        reorder_stats, restaurant_names, "restaurant_key", "order_number", like=metrics
    ).selectExpr(
        "restaurant_id",
        "order_number",
        "restaurant_name",
        "orders",
        "followed",
        "followed / orders AS reorder_rate",
        "median_gap_days",
        "spend / orders AS avg_running_spend",
    )
