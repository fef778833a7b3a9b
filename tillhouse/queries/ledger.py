"""Queries for the processing ledger and the catch-up jobs it drives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.codes import PAYMENT_MIX
from tillhouse.operators.ledger import (
    CUSTOMER_METRICS,
    RESTAURANT_METRICS,
    find_pending_work,
    filter_processed,
)
from tillhouse.plans.ledger import mark_processed, delete_ledger_entries
from tillhouse.plans.metrics import (
    catch_up_customer_metrics,
    catch_up_restaurant_metrics,
)
from tillhouse.queries.inputs import (
    LOAD_TIME,
    cast_money_to_double,
    read_table,
    create_seeded_warehouse,
)
from tillhouse.tables import ENVELOPES, LEDGER, ORDERS, PAYMENTS


def ledger_unprocessed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of stored order and fact type that has no ledger entry."""
    pending_work = find_pending_work(
        read_table(spark, data_dir, ORDERS), read_table(spark, data_dir, LEDGER)
    )
    return pending_work.select(
        "order_id", "fact_type", "restaurant_id", "creation_date"
    )


def ledger_processed_orders(
    spark: SparkSession, data_dir: str, fact_type: str = CUSTOMER_METRICS
) -> DataFrame:
    """Return stored orders with a ledger entry for ``fact_type``, which catch-up jobs skip."""
    orders = read_table(spark, data_dir, ORDERS)
    ledger = read_table(spark, data_dir, LEDGER)
    return filter_processed(orders, ledger, fact_type).select(
        "order_id", "restaurant_id", "creation_date"
    )


def ledger_mark_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add missing metric entries for sales and summarise the ledger by order and fact type."""
    warehouse = create_seeded_warehouse(spark, data_dir, ORDERS, LEDGER)
    first_new_id = mark_processed(warehouse, LOAD_TIME).agg(F.min("mark_id")).scalar()
    return (
        warehouse.read(LEDGER)
        .withColumn(
            "is_new", F.coalesce(F.col("mark_id") >= first_new_id, F.lit(False))
        )
        .groupBy("order_id", "fact_type")
        .agg(
            F.count("*").alias("marks"),
            F.min("processed_date").alias("processed_date"),
            F.bool_or("is_new").alias("added"),
        )
    )


def ledger_reset(
    spark: SparkSession, data_dir: str, fact_type: str | None = RESTAURANT_METRICS
) -> DataFrame:
    """Delete the ledger entries of refetched orders and return the remaining entries."""
    warehouse = create_seeded_warehouse(spark, data_dir, LEDGER)
    delete_ledger_entries(warehouse, read_table(spark, data_dir, ENVELOPES), fact_type)
    return warehouse.read(LEDGER)


def restaurant_days_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each restaurant day that has an unprocessed order, using all of its orders."""
    warehouse = create_seeded_warehouse(spark, data_dir, ORDERS, PAYMENTS, LEDGER)
    daily_metrics = catch_up_restaurant_metrics(warehouse, LOAD_TIME).select(
        "restaurant_id",
        "day",
        "unprocessed_orders",
        "total_orders",
        "total_revenue",
        "avg_order_value",
        *PAYMENT_MIX,
        "peak_hour",
        "peak_hour_orders",
    )
    return cast_money_to_double(daily_metrics)


def customer_metrics_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer metrics for unprocessed orders using each customer's full order history."""
    warehouse = create_seeded_warehouse(spark, data_dir, ORDERS, LEDGER)
    metrics = catch_up_customer_metrics(warehouse, LOAD_TIME).select(
        "order_id",
        "customer_id",
        "running_order_count",
        "running_total_spend",
        "days_since_last_order",
        "daily_orders",
    )
    return cast_money_to_double(metrics)
