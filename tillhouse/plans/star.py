"""Load the full star schema from the operational tables or from a batch of envelopes."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_money
from tillhouse.functions.times import truncate_to_day
from tillhouse.operators.audits import (
    check_foreign_key,
    check_not_null,
    check_uniqueness,
)
from tillhouse.operators.facts import first_valid_orders, first_valid_payments
from tillhouse.operators.flatten import extract_all_versions
from tillhouse.operators.merge import first_per_key
from tillhouse.plans import dimensions, metrics
from tillhouse.plans.facts import load_order_facts, load_payment_facts
from tillhouse.plans.ingest import MergeResult, ingest_parsed
from tillhouse.plans.ledger import mark_processed
from tillhouse.session import run_concurrently
from tillhouse.sources.envelopes import filter_valid_envelopes
from tillhouse.sources.keys import KeySet
from tillhouse.sources.scratch import materialize, materialize_result, scratch_scope
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_DATETIME,
    DIM_PAYMENT_METHOD,
    DIM_PROMOTION,
    DIM_RESTAURANT,
    DIMENSIONS,
    FACT_CUSTOMER_METRICS,
    FACT_ORDERS,
    FACT_PAYMENTS,
    FACT_RESTAURANT_METRICS,
    FACTS,
    LEDGER,
    OPERATIONAL_TABLES,
    ORDERS,
    PAYMENTS,
    PROMOTIONS,
    REJECTED_ORDERS,
    REJECTED_PAYMENTS,
    RESTAURANTS,
    UNRESOLVED_KEYS,
    Table,
)

SURROGATE_KEYS = {
    DIM_DATETIME: "datetime_key",
    DIM_RESTAURANT: "restaurant_key",
    DIM_CUSTOMER: "customer_key",
    DIM_PROMOTION: "promotion_key",
    DIM_PAYMENT_METHOD: "payment_method_key",
    FACT_ORDERS: "order_key",
}
CONTROL_TOTAL_COLUMNS = {
    FACT_ORDERS: "total",
    FACT_PAYMENTS: "total_amount",
    FACT_RESTAURANT_METRICS: "total_revenue",
}
_REQUIRED_KEYS = set(SURROGATE_KEYS.values()) - {"promotion_key"}
# Order columns required by the customer dimension, the customer metrics and the ledger.
_HISTORY_COLUMNS = [
    "order_id",
    "restaurant_id",
    "customer_id",
    "creation_date",
    "total",
    "used_points",
]


def load_star_schema(
    warehouse: Warehouse, now: datetime, sort_adopted: bool = True
) -> None:
    """Update all nine star schema tables from the full contents of the operational tables.

    With ``sort_adopted``, tables still backed by adopted files are also compacted into sorted
    files, so that later batches read only the data they affect.
    """

    def load_order_and_payment_facts() -> None:
        load_order_facts(warehouse)
        load_payment_facts(warehouse)

    with scratch_scope(warehouse.spark), warehouse.transaction():
        adopted_tables = filter(
            warehouse.is_adopted, (*OPERATIONAL_TABLES, LEDGER) if sort_adopted else ()
        )
        warehouse.create(*DIMENSIONS, *FACTS, REJECTED_ORDERS, REJECTED_PAYMENTS)
        run_concurrently(
            warehouse.spark,
            partial(dimensions.load_dimensions, warehouse, now),
            *[partial(warehouse.compact, table) for table in adopted_tables],
        )
        run_concurrently(
            warehouse.spark,
            load_order_and_payment_facts,
            lambda: metrics.load_customer_metrics(warehouse),
            lambda: metrics.load_restaurant_metrics(warehouse),
            lambda: mark_processed(warehouse, now),
        )


def ensure_star_schema(warehouse: Warehouse, now: datetime) -> None:
    """Build the star schema from the operational tables if it does not exist yet."""
    with warehouse.transaction():
        if not warehouse.has(FACT_ORDERS) and any(
            map(warehouse.holds_data, OPERATIONAL_TABLES)
        ):
            load_star_schema(warehouse, now, sort_adopted=False)


def load_envelopes(warehouse: Warehouse, parsed: DataFrame, now: datetime) -> None:
    """Atomically load materialized, parsed envelopes into the operational tables and star schema.

    Existing data is backfilled into the star schema first. After that, only the rows affected by
    the batch are recomputed.
    """
    with scratch_scope(warehouse.spark), warehouse.transaction():
        ensure_star_schema(warehouse, now)
        merges = ingest_parsed(warehouse, parsed)
        warehouse.create(*DIMENSIONS, *FACTS)
        if not merges[ORDERS].keys.is_empty:
            _update_star(warehouse, filter_valid_envelopes(parsed), merges, now)


def catch_up(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Compute both metric facts for unprocessed orders and return the recomputed restaurant days.

    Dimensions are loaded first, since orders not yet recorded in the ledger may reference missing
    dimension members or dates.
    """

    def load_pending_metrics() -> DataFrame:
        with warehouse.transaction():
            dimensions.load_dimensions(warehouse, now)
            metrics.catch_up_customer_metrics(warehouse, now)
            return metrics.catch_up_restaurant_metrics(warehouse, now)

    return materialize_result(warehouse.spark, load_pending_metrics)


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each star schema table's row count and its revenue or payment total, if any."""
    amounts = {
        table: sum_money(column) for table, column in CONTROL_TOTAL_COLUMNS.items()
    }
    totals = [
        warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            amounts.get(table, F.lit(None)).alias("amount"),
        )
        for table in (*DIMENSIONS, *FACTS)
    ]
    return reduce(DataFrame.union, totals)


def check_star_integrity(warehouse: Warehouse) -> DataFrame:
    """Return one row per uniqueness, foreign key and not-null check on the star schema.

    Only the promotion key is nullable. Metric rows whose dimension member is not loaded yet count
    as violations; `UNRESOLVED_KEYS` lists them.
    """
    read = warehouse.read
    uniqueness_checks = [
        check_uniqueness(
            f"{table.name}_unique",
            read(table),
            [SURROGATE_KEYS[table]] if table in SURROGATE_KEYS else table.key,
        )
        for table in (*DIMENSIONS, *FACTS)
    ]
    foreign_key_checks = [
        check_foreign_key(f"{fact.name}_{key}", read(fact), read(parent), key)
        for fact in FACTS
        for parent, key in SURROGATE_KEYS.items()
        if key in fact.columns and parent is not fact
    ]
    not_null_checks = [
        check_not_null(
            fact.name, read(fact), sorted(_REQUIRED_KEYS & fact.columns.keys())
        )
        for fact in FACTS
    ]
    return reduce(
        DataFrame.union, uniqueness_checks + foreign_key_checks + not_null_checks
    )


def _update_star(
    warehouse: Warehouse,
    envelopes: DataFrame,
    merges: dict[Table, MergeResult],
    now: datetime,
) -> None:
    """Update the star schema from valid envelopes just merged into the operational tables.

    Insert-only tables keep the first valid version of a row rather than the latest, which gives
    the same result as loading the envelopes one at a time.
    """
    spark = warehouse.spark
    merged_restaurant_ids = merges[RESTAURANTS].keys
    payments = extract_all_versions(envelopes, PAYMENTS)

    def prepare_orders_and_affected_keys() -> list:
        versions = extract_all_versions(envelopes, ORDERS).unionByName(
            _get_retryable_orders(warehouse, merges)
        )
        return run_concurrently(
            spark,
            lambda: materialize(first_valid_orders(versions), packed=True),
            lambda: get_affected_keys_and_history(versions),
        )

    def get_affected_keys_and_history(
        versions: DataFrame,
    ) -> tuple[KeySet, KeySet, DataFrame]:
        affected_keys = KeySet(
            materialize(_get_affected_keys(warehouse, versions, merges))
        )
        customer_ids = affected_keys.only("customer_id")
        order_history = warehouse.read(ORDERS, customer_ids).select(_HISTORY_COLUMNS)
        return affected_keys, customer_ids, materialize(order_history, packed=True)

    def load_restaurant_dimension() -> None:
        dimensions.load_restaurants(
            warehouse,
            warehouse.read(RESTAURANTS, merged_restaurant_ids),
            merged_restaurant_ids,
        )

    def load_promotion_dimension() -> None:
        if not merges[PROMOTIONS].keys.is_empty:
            first_versions = first_per_key(
                extract_all_versions(envelopes, PROMOTIONS),
                PROMOTIONS.key,
                ["fetch_id"],
            )
            dimensions.load_promotions(
                warehouse,
                first_versions,
                merges[PROMOTIONS].keys,
                merged_restaurant_ids,
            )

    def load_order_and_payment_facts() -> None:
        loaded_order_ids = load_order_facts(warehouse, orders).select("order_id")
        pending_payments = merges[PAYMENTS].keys.others(
            warehouse.read(PAYMENTS, loaded_order_ids), PAYMENTS.key
        )
        candidates = payments.unionByName(pending_payments, allowMissingColumns=True)
        load_payment_facts(warehouse, materialize(candidates, packed=True))

    def load_dimensions_and_facts() -> None:
        run_concurrently(
            spark,
            load_promotion_dimension,
            lambda: dimensions.load_customers(
                warehouse, now, customer_ids, order_history
            ),
            lambda: dimensions.load_payment_methods(
                warehouse, payments_by_method, orders, merged_restaurant_ids
            ),
        )
        run_concurrently(
            spark,
            load_order_and_payment_facts,
            lambda: metrics.refresh_customer_metrics(
                warehouse, affected_keys.rows, order_history, changed_orders
            ),
        )

    (orders, (affected_keys, customer_ids, order_history)), _ = run_concurrently(
        spark, prepare_orders_and_affected_keys, load_restaurant_dimension
    )
    changed_orders = merges[ORDERS].keys.matching(order_history, ORDERS.key)
    payments_by_method = first_valid_payments(
        payments, per=[*PAYMENTS.key, *DIM_PAYMENT_METHOD.key]
    )
    if merges[ORDERS].keys.are_many:
        # Materialize both DataFrames so the steps that reuse them do not repeat their shuffles.
        changed_orders, payments_by_method = run_concurrently(
            spark,
            *[
                partial(materialize, df, packed=True)
                for df in (changed_orders, payments_by_method)
            ],
        )
    dates = orders.select("creation_date").union(changed_orders.select("creation_date"))
    restaurant_ids = affected_keys.only("restaurant_id")
    run_concurrently(
        spark,
        load_dimensions_and_facts,
        lambda: metrics.refresh_restaurant_metrics(
            warehouse, affected_keys.rows, restaurant_ids
        ),
        lambda: dimensions.load_calendar(warehouse, dates, now),
        lambda: mark_processed(warehouse, now, changed_orders),
    )


def _get_affected_keys(
    warehouse: Warehouse, versions: DataFrame, merges: dict[Table, MergeResult]
) -> DataFrame:
    """Return each (restaurant, customer, day) whose metrics or keys the batch may change.

    This covers the new and previous versions of the batch's orders, and metric rows with
    unresolved keys whose dimension member is in the batch. Payments carry their own order ID, so
    they may also affect orders outside the batch.
    """
    order_merge = merges[ORDERS]
    payment_merge = merges[PAYMENTS]
    payment_order_ids = payment_merge.offered.select("order_id").union(
        payment_merge.previous.select("order_id")
    )
    referenced_orders = warehouse.read(
        ORDERS, order_merge.keys.others(payment_order_ids, ORDERS.key)
    )
    unresolved_metrics = _get_retryable_rows(
        warehouse, UNRESOLVED_KEYS[FACT_CUSTOMER_METRICS], merges
    )
    key_dfs = [
        df.select(
            "restaurant_id",
            "customer_id",
            truncate_to_day("creation_date").alias("day"),
        )
        for df in (versions, order_merge.previous, referenced_orders)
    ]
    return reduce(
        DataFrame.union, key_dfs, unresolved_metrics.select(key_dfs[0].columns)
    ).distinct()


def _get_retryable_orders(
    warehouse: Warehouse, merges: dict[Table, MergeResult]
) -> DataFrame:
    """Return rejected orders outside the batch whose missing dimension member is in the batch."""
    retryable_ids = _get_retryable_rows(warehouse, REJECTED_ORDERS, merges).select(
        "order_id"
    )
    return warehouse.read(ORDERS, merges[ORDERS].keys.others(retryable_ids, ORDERS.key))


def _get_retryable_rows(
    warehouse: Warehouse, table: Table, merges: dict[Table, MergeResult]
) -> DataFrame:
    """Return rows whose ``reason`` is an unknown restaurant or customer that is in this batch."""
    retryable_dfs = [
        warehouse.read(table, merges[parent].keys).filter(
            F.col("reason").like(f"unknown%{name}%")
        )
        for parent, name in ((RESTAURANTS, "restaurant"), (CUSTOMERS, "customer"))
    ]
    return reduce(DataFrame.union, retryable_dfs)
