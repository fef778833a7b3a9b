"""Load the five dimension tables. Surrogate keys are stable; new members continue the sequence.

An optional `KeySet` holds the keys of a batch and restricts reads of the stored tables to them.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.calendar import (
    HISTORY_START,
    HOURLY_GRAIN_MINUTES,
    MARGIN,
    TimeBounds,
    get_time_bounds,
    build_calendar_rows,
    initial_span,
    find_missing_spans,
)
from tillhouse.operators.customer_dimension import (
    close_outdated_versions,
    current_identities,
    current_keys,
    customer_profiles,
    open_new_versions,
    overwrite_current_versions,
)
from tillhouse.operators.dimensions import (
    build_payment_method_members,
    build_promotion_members,
    build_restaurant_members,
)
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ordering import with_surrogate_keys
from tillhouse.session import run_concurrently
from tillhouse.sources.keys import KeySet
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    CONTACT_DETAILS,
    CUSTOMER_HISTORY_START,
    CUSTOMER_VERSIONS,
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_DATETIME,
    DIM_PAYMENT_METHOD,
    DIM_PROMOTION,
    DIM_RESTAURANT,
    ORDERS,
    PAYMENTS,
    PROMOTIONS,
    RESTAURANTS,
    Table,
)


def read_restaurant_keys(
    warehouse: Warehouse, restaurant_ids: KeySet | None = None
) -> DataFrame:
    return warehouse.read(DIM_RESTAURANT, restaurant_ids).select(
        "restaurant_id", "restaurant_key"
    )


def read_customer_keys(
    warehouse: Warehouse, customer_ids: KeySet | None = None
) -> DataFrame:
    return current_keys(warehouse.read(DIM_CUSTOMER, customer_ids))


def load_dimensions(warehouse: Warehouse, now: datetime) -> None:
    """Update all five dimensions from a full read of the operational tables."""
    spark = warehouse.spark

    def load_restaurants_and_dependents() -> None:
        load_restaurants(warehouse, warehouse.read(RESTAURANTS))
        run_concurrently(
            spark,
            lambda: load_customers(warehouse, now),
            lambda: load_promotions(warehouse, warehouse.read(PROMOTIONS)),
        )

    with warehouse.transaction():
        orders = warehouse.read(ORDERS)
        run_concurrently(
            spark,
            load_restaurants_and_dependents,
            lambda: load_calendar(warehouse, orders, now),
            lambda: load_payment_methods(warehouse, warehouse.read(PAYMENTS), orders),
        )


def load_calendar(
    warehouse: Warehouse,
    orders: DataFrame,
    now: datetime,
    grain_minutes: int = HOURLY_GRAIN_MINUTES,
) -> None:
    """Create or extend the calendar to cover ``orders`` and the coming year.

    ``grain_minutes`` applies only when the calendar is created.
    """
    order_bounds = get_time_bounds(orders, "creation_date")
    with warehouse.transaction():
        if not warehouse.holds_data(DIM_DATETIME):
            span = initial_span(order_bounds, now)
            warehouse.append(
                DIM_DATETIME, build_calendar_rows(warehouse.spark, span, grain_minutes)
            )
        elif not _calendar_covers(warehouse, order_bounds, now):
            extend_calendar(warehouse, orders, now)


def extend_calendar(
    warehouse: Warehouse, orders: DataFrame, now: datetime
) -> DataFrame:
    """Append missing days to the calendar at its existing grain.

    Returns the added rows, each with the ``reason`` for adding it.
    """
    with warehouse.transaction():
        calendar_bounds = get_time_bounds(warehouse.read(DIM_DATETIME), "hour_start")
        grain_minutes = HOURLY_GRAIN_MINUTES - (
            calendar_bounds.last.minute if calendar_bounds else 0
        )
        spans = find_missing_spans(
            calendar_bounds, get_time_bounds(orders, "creation_date"), now
        )
        empty_df = DIM_DATETIME.empty(warehouse.spark).withColumn("reason", F.lit(""))
        span_dfs = [
            build_calendar_rows(warehouse.spark, span, grain_minutes) for span in spans
        ]
        new_rows = reduce(DataFrame.union, span_dfs, empty_df)
        if spans:
            warehouse.append(DIM_DATETIME, new_rows)
    return new_rows


def load_restaurants(
    warehouse: Warehouse, restaurants: DataFrame, restaurant_ids: KeySet | None = None
) -> None:
    """Insert new restaurants and overwrite changed names (SCD Type 1)."""
    table = DIM_RESTAURANT
    with warehouse.transaction():
        existing = warehouse.read(table, restaurant_ids).selectExpr(
            "restaurant_id", "restaurant_key", "restaurant_name AS stored_name"
        )
        changed = (
            build_restaurant_members(restaurants)
            .join(existing, "restaurant_id", "left")
            .filter(
                "restaurant_key IS NULL OR restaurant_name IS DISTINCT FROM stored_name"
            )
        )
        if not warehouse.holds_data(table) or not changed.isEmpty():
            new_members = changed.filter("restaurant_key IS NULL").drop(
                "restaurant_key"
            )
            inserts = _assign_surrogate_keys(
                warehouse, table, new_members, "restaurant_key", table.key
            )
            warehouse.upsert(
                table, changed.dropna(subset="restaurant_key").unionByName(inserts)
            )


def load_promotions(
    warehouse: Warehouse,
    promotions: DataFrame,
    promotion_ids: KeySet | None = None,
    restaurant_ids: KeySet | None = None,
) -> None:
    """Insert new promotions. Existing rows are never updated (SCD Type 0)."""
    table = DIM_PROMOTION
    with warehouse.transaction():
        existing = warehouse.read(table, promotion_ids)
        new_members = build_promotion_members(promotions).join(
            existing, table.key, "anti"
        )
        keyed_members = _assign_surrogate_keys(
            warehouse, table, new_members, "promotion_key", table.key
        )
        restaurant_keys = read_restaurant_keys(warehouse, restaurant_ids)
        inserts = lookup(
            keyed_members,
            restaurant_keys,
            "restaurant_id",
            "promotion_id",
            like=promotions,
        )
        warehouse.append(table, inserts)


def load_payment_methods(
    warehouse: Warehouse,
    payments: DataFrame,
    orders: DataFrame,
    restaurant_ids: KeySet | None = None,
) -> None:
    """Insert payment methods first seen in ``payments``. ``orders`` supplies their dates."""
    table = DIM_PAYMENT_METHOD
    with warehouse.transaction():
        existing_keys = warehouse.read(table, restaurant_ids).select(table.key)
        unmatched_payments = lookup(
            payments, existing_keys, table.key, "payment_id", "anti"
        )
        if not warehouse.holds_data(table) or not unmatched_payments.isEmpty():
            new_members = build_payment_method_members(unmatched_payments, orders)
            key_col = "payment_method_key"
            inserts = with_surrogate_keys(
                new_members, key_col, table.key, warehouse.greatest(table, key_col)
            )
            warehouse.append(table, inserts)


def enable_customer_history(warehouse: Warehouse, now: datetime) -> None:
    """Enable SCD Type 2 history of contact details for all subsequent loads of this warehouse."""
    with warehouse.transaction():
        if not warehouse.has(CUSTOMER_HISTORY_START):
            history_start = warehouse.spark.range(1).select(
                timestamp_literal(now).alias("kept_since")
            )
            warehouse.append(CUSTOMER_HISTORY_START, history_start)


def load_customers(
    warehouse: Warehouse,
    now: datetime,
    customer_ids: KeySet | None = None,
    customer_orders: DataFrame | None = None,
) -> None:
    """Upsert details and lifetime metrics for the given customers (all by default).

    Current rows are overwritten in place (SCD Type 1). After `enable_customer_history`, a change
    in contact details closes the current row and opens a new one instead (SCD Type 2). Pass
    ``customer_orders`` to avoid rereading the customers' stored orders.
    """
    table = DIM_CUSTOMER
    with warehouse.transaction():
        customers = warehouse.read(CUSTOMERS, customer_ids)
        orders = (
            warehouse.read(ORDERS, customer_ids)
            if customer_orders is None
            else customer_orders
        )
        if warehouse.has(CUSTOMER_HISTORY_START):
            closed_versions = close_outdated_versions(
                customers, warehouse.read(table, customer_ids), now
            )
            warehouse.upsert(table, closed_versions)
        existing = warehouse.read(table, customer_ids)
        new_versions = open_new_versions(
            customers.select("customer_id", "restaurant_id"), existing, now
        )
        new_versions = _assign_surrogate_keys(
            warehouse, table, new_versions, "customer_key", ["customer_id"]
        )
        identities = current_identities(existing, new_versions)
        profiles = customer_profiles(customers, orders, now)

        def with_restaurant_key(
            df: DataFrame, restaurant_ids: KeySet | None
        ) -> DataFrame:
            restaurant_keys = read_restaurant_keys(warehouse, restaurant_ids)
            return lookup(
                df, restaurant_keys, "restaurant_id", "customer_key", like=customers
            )

        if customer_ids is None:
            # Look up the restaurant key first so that the join shuffles only ID columns.
            warehouse.upsert(
                table,
                overwrite_current_versions(
                    existing, with_restaurant_key(identities, None), profiles
                ),
            )
        else:
            updates = materialize(
                overwrite_current_versions(existing, identities, profiles)
            )
            keys = KeySet(updates.select("customer_key", "restaurant_id"))
            warehouse.rewrite(
                table,
                keys.only(*table.key),
                with_restaurant_key(updates, keys.only("restaurant_id")),
            )


def record_customer_versions(warehouse: Warehouse, now: datetime) -> None:
    """Record SCD Type 2 history of contact details: close outdated versions and open new ones.

    Both writes commit atomically, so readers never see a customer without a current version.
    """
    table = CUSTOMER_VERSIONS
    with warehouse.transaction():
        customers = warehouse.read(CUSTOMERS).select(
            "customer_id", "restaurant_id", *CONTACT_DETAILS
        )
        warehouse.upsert(
            table, close_outdated_versions(customers, warehouse.read(table), now)
        )
        new_versions = open_new_versions(customers, warehouse.read(table), now)
        inserts = _assign_surrogate_keys(
            warehouse, table, new_versions, "customer_key", ["customer_id"]
        )
        warehouse.append(table, inserts)


def _calendar_covers(
    warehouse: Warehouse, order_bounds: TimeBounds | None, now: datetime
) -> bool:
    """Return whether the calendar covers the required date range.

    The calendar has no gaps, so checking the first and last dates is enough.
    """
    horizon_date = (now + MARGIN).date() + timedelta(days=1)
    required_dates = [
        HISTORY_START,
        horizon_date,
        *[ts.date() for ts in order_bounds or ()],
    ]
    boundary_rows = warehouse.read(DIM_DATETIME).filter(
        F.col("calendar_date").isin(min(required_dates), max(required_dates))
    )
    return len(boundary_rows.filter("hour = 0 AND minute = 0").collect()) == 2


def _assign_surrogate_keys(
    warehouse: Warehouse,
    table: Table,
    new_members: DataFrame,
    key_col: str,
    order: list[str],
) -> DataFrame:
    """Assign surrogate keys to new members. Most batches have none and skip key generation."""
    if warehouse.holds_data(table) and new_members.isEmpty():
        return new_members.filter("false").withColumn(key_col, F.lit(None).cast("long"))
    return with_surrogate_keys(
        new_members, key_col, order, warehouse.greatest(table, key_col)
    )
