"""Load the two metric fact tables by full refresh, incremental refresh, or ledger catch-up."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.orders import is_sale, filter_sales
from tillhouse.operators.customer_metrics import customer_order_metrics
from tillhouse.operators.ledger import (
    CUSTOMER_METRICS,
    RESTAURANT_METRICS,
    filter_unprocessed,
)
from tillhouse.operators.restaurant_metrics import (
    DAY_METRIC_INPUTS,
    RESTAURANT_DAY_KEY,
    compute_daily_metrics,
    restaurant_days,
    with_cumulative_rating,
)
from tillhouse.plans.dimensions import read_customer_keys, read_restaurant_keys
from tillhouse.plans.ledger import append_ledger_entries
from tillhouse.session import run_concurrently
from tillhouse.sources.keys import KeySet
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    DIM_RESTAURANT,
    FACT_CUSTOMER_METRICS,
    FACT_RESTAURANT_METRICS,
    LEDGER,
    ORDERS,
    PAYMENTS,
    UNRESOLVED_KEYS,
    Table,
)


def load_customer_metrics(warehouse: Warehouse) -> None:
    """Recompute customer metrics for all sales."""
    with warehouse.transaction():
        metrics = _compute_customer_metrics(
            warehouse, filter_sales(warehouse.read(ORDERS))
        )
        _replace_metrics(warehouse, FACT_CUSTOMER_METRICS, metrics)


def refresh_customer_metrics(
    warehouse: Warehouse,
    affected_days: DataFrame,
    customer_orders: DataFrame,
    changed_orders: DataFrame,
) -> None:
    """Recompute each affected customer's metrics from their earliest affected day onward.

    ``affected_days`` has each ``customer_id`` and ``day`` with an added, removed or updated order.
    ``customer_orders`` holds all orders of those customers and must be materialized. Metrics are
    deleted for any ``changed_orders`` that are no longer sales.
    """
    sales_history = filter_sales(customer_orders)
    dimension_ids = KeySet(
        sales_history.select("customer_id", "restaurant_id").distinct()
    )
    with warehouse.transaction():
        metrics = _compute_customer_metrics(
            warehouse, sales_history, affected_days, dimension_ids
        )
        _upsert_metrics(
            warehouse,
            FACT_CUSTOMER_METRICS,
            metrics,
            delete=changed_orders.filter(~is_sale()),
        )


def catch_up_customer_metrics(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Upsert and return metrics for unprocessed sales, and record those sales in the ledger."""
    with warehouse.transaction():
        pending = _get_pending_sales(warehouse, CUSTOMER_METRICS)
        dimension_ids = KeySet(pending.select("customer_id", "restaurant_id"))
        sales_history = filter_sales(
            warehouse.read(ORDERS, dimension_ids.only("customer_id"))
        )
        metrics = _compute_customer_metrics(
            warehouse, sales_history, pending, dimension_ids
        )
        updates = metrics.join(pending, "order_id", "semi")
        upserted = _upsert_metrics(warehouse, FACT_CUSTOMER_METRICS, updates)
        append_ledger_entries(warehouse, pending, now)
    return upserted


def load_restaurant_metrics(warehouse: Warehouse) -> None:
    """Recompute metrics for every restaurant and day with sales."""
    with warehouse.transaction():
        daily_metrics = restaurant_days(
            filter_sales(warehouse.read(ORDERS)), warehouse.read(PAYMENTS)
        )
        keyed_metrics = daily_metrics.join(
            read_restaurant_keys(warehouse), "restaurant_id", "left"
        )
        _replace_metrics(warehouse, FACT_RESTAURANT_METRICS, keyed_metrics)


def refresh_restaurant_metrics(
    warehouse: Warehouse, affected_days: DataFrame, restaurant_ids: KeySet
) -> None:
    """Recompute each restaurant and ``day`` in ``affected_days``, deleting days with no sales left.

    A late-arriving or updated rating also affects the cumulative rating of the restaurant's later
    days. Those rows are restated from their stored totals and written only if the value changed.
    """
    table = FACT_RESTAURANT_METRICS
    day_keys = KeySet(affected_days.filter("day IS NOT NULL")).only(*RESTAURANT_DAY_KEY)
    with warehouse.transaction():
        unaffected_days = day_keys.others(
            warehouse.read(table, restaurant_ids), table.key
        )
        all_days = unaffected_days.withColumnRenamed(
            "cumulative_avg_rating", "stored_rating"
        ).unionByName(
            _recompute_daily_metrics(warehouse, day_keys, restaurant_ids),
            allowMissingColumns=True,
        )
        updates = with_cumulative_rating(all_days).filter(
            "cumulative_avg_rating IS DISTINCT FROM stored_rating"
        )
        _upsert_metrics(warehouse, table, updates, delete=day_keys.rows)


def catch_up_restaurant_metrics(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Recompute days with unprocessed sales, then record those sales in the ledger.

    Other days are not written and their stored totals may be stale, so ratings are aggregated from
    the orders. Returns the recomputed days with their ``unprocessed_orders`` count.
    """
    with warehouse.transaction():
        pending = _get_pending_sales(warehouse, RESTAURANT_METRICS)
        pending_counts = pending.groupBy(RESTAURANT_DAY_KEY).agg(
            F.count("*").alias("unprocessed_orders")
        )
        restaurant_ids = KeySet(pending.select("restaurant_id").distinct())
        all_days = compute_daily_metrics(
            filter_sales(warehouse.read(ORDERS, restaurant_ids))
        )
        ratings = with_cumulative_rating(all_days).select(
            *RESTAURANT_DAY_KEY, "cumulative_avg_rating"
        )
        day_keys = KeySet(pending_counts.select(RESTAURANT_DAY_KEY))
        updates = _recompute_daily_metrics(warehouse, day_keys, restaurant_ids).join(
            ratings, RESTAURANT_DAY_KEY
        )
        upserted = _upsert_metrics(warehouse, FACT_RESTAURANT_METRICS, updates)
        append_ledger_entries(warehouse, pending, now)
    return upserted.join(pending_counts, RESTAURANT_DAY_KEY)


def _replace_metrics(warehouse: Warehouse, table: Table, metrics: DataFrame) -> None:
    # Skip range partitioning: rows arrive clustered by customer or restaurant, as updates do.
    warehouse.replace(table, metrics, in_ranges=False)
    if warehouse.has(DIM_RESTAURANT):
        warehouse.replace(
            UNRESOLVED_KEYS[table], _find_unresolved_keys(warehouse.read(table))
        )


def _upsert_metrics(
    warehouse: Warehouse,
    table: Table,
    metrics: DataFrame,
    delete: DataFrame | None = None,
) -> DataFrame:
    """Upsert into a metric fact table and keep its unresolved keys table in sync."""
    metrics = materialize(table.conform(metrics), packed=True)
    upsert_keys = metrics.select(table.key)
    keys = KeySet(
        upsert_keys if delete is None else upsert_keys.union(delete.select(table.key))
    )
    steps = [partial(warehouse.rewrite, table, keys, metrics)]
    if warehouse.has(DIM_RESTAURANT):
        steps.append(
            partial(
                warehouse.rewrite,
                UNRESOLVED_KEYS[table],
                keys,
                _find_unresolved_keys(metrics),
            )
        )
    run_concurrently(warehouse.spark, *steps)
    return metrics


def _find_unresolved_keys(metrics: DataFrame) -> DataFrame:
    """Return rows with a null dimension key.

    Each row gets a ``reason``, such as 'unknown_customer_and_restaurant'.
    """
    dimensions = [
        dim for dim in ("customer", "restaurant") if f"{dim}_key" in metrics.columns
    ]
    reason_parts = [F.when(F.isnull(f"{dim}_key"), dim) for dim in dimensions]
    return metrics.filter(
        " OR ".join(f"{dim}_key IS NULL" for dim in dimensions)
    ).withColumn(
        "reason", F.concat(F.lit("unknown_"), F.concat_ws("_and_", *reason_parts))
    )


def _get_pending_sales(warehouse: Warehouse, fact_type: str) -> DataFrame:
    sales = filter_sales(warehouse.read(ORDERS)).select(
        "order_id", "customer_id", *RESTAURANT_DAY_KEY
    )
    pending = filter_unprocessed(sales, warehouse.read(LEDGER), fact_type)
    return materialize(pending).withColumn("fact_type", F.lit(fact_type))


def _recompute_daily_metrics(
    warehouse: Warehouse, day_keys: KeySet, restaurant_ids: KeySet
) -> DataFrame:
    """Compute metrics for the given days, with the restaurant key but no cumulative rating."""
    orders = warehouse.read(ORDERS, restaurant_ids if restaurant_ids.are_few else None)
    sales = day_keys.matching(filter_sales(orders), ORDERS.key)
    sales = materialize(sales.select(DAY_METRIC_INPUTS), packed=True)
    metrics = compute_daily_metrics(
        sales, warehouse.read(PAYMENTS, sales.select("order_id"))
    )
    return metrics.join(
        read_restaurant_keys(warehouse, restaurant_ids), "restaurant_id", "left"
    )


def _compute_customer_metrics(
    warehouse: Warehouse,
    sales: DataFrame,
    affected_days: DataFrame | None = None,
    dimension_ids: KeySet | None = None,
) -> DataFrame:
    """Compute customer metrics for ``sales``, with customer and restaurant keys.

    If given, ``affected_days`` limits the output to each customer's earliest affected day onward,
    and ``dimension_ids`` restricts the dimension reads to those IDs.
    """
    customer_keys = read_customer_keys(
        warehouse, dimension_ids and dimension_ids.only("customer_id")
    )
    output_filter = None
    if affected_days is not None:
        start_days = affected_days.groupBy("customer_id").agg(
            F.min("day").alias("since")
        )
        customer_keys = start_days.join(
            customer_keys.hint("merge"), "customer_id", "left"
        )
        output_filter = "day >= since"
    restaurant_keys = read_restaurant_keys(
        warehouse, dimension_ids and dimension_ids.only("restaurant_id")
    )
    return customer_order_metrics(sales, customer_keys, output_filter, restaurant_keys)
