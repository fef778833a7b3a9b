"""Sync checkpoint maintenance jobs. Each job returns the rows that it wrote or would write."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import checkpoints
from tillhouse.operators.flatten import extract_latest_rows
from tillhouse.operators.merge import last_per_key
from tillhouse.sources.envelopes import FETCH_ORDER
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import CHECKPOINTS, ORDERS, PAGE_TRACKERS, RESTAURANTS

RestaurantIds = Collection[int] | None


def filter_by_restaurants(df: DataFrame, restaurant_ids: RestaurantIds) -> DataFrame:
    """Filter to the given restaurants, or return all rows if ``restaurant_ids`` is None."""
    if restaurant_ids is None:
        return df
    return df.filter(F.col("restaurant_id").isin(list(restaurant_ids)))


def record_progress(
    warehouse: Warehouse, progress: DataFrame, now: datetime, only_forward: bool = True
) -> DataFrame:
    """Create or advance checkpoints with `checkpoints.advance_by_progress` and return its result."""
    with warehouse.transaction():
        existing = warehouse.read(CHECKPOINTS)
        result = materialize(
            checkpoints.advance_by_progress(existing, progress, now, only_forward)
        )
        updates = result.filter("created OR advanced")
        warehouse.rewrite(CHECKPOINTS, updates.select(CHECKPOINTS.key), updates)
    return result


def advance_checkpoints(
    warehouse: Warehouse, envelopes: DataFrame, now: datetime
) -> DataFrame:
    """Advance checkpoints past a loaded batch of materialized, valid envelopes."""
    headers = envelopes.select(
        "order_id", "restaurant_id", "creation_date", *FETCH_ORDER
    )
    progress = checkpoints.summarize_progress(
        last_per_key(headers, ["order_id"], FETCH_ORDER)
    )
    names = extract_latest_rows(envelopes, RESTAURANTS).select("restaurant_id", "name")
    return record_progress(warehouse, progress.join(names, "restaurant_id"), now)


def replay_daily_cycles(
    warehouse: Warehouse, envelopes: DataFrame, now: datetime
) -> DataFrame:
    """Advance checkpoints day by day through a backlog of valid envelopes and report each day."""
    with warehouse.transaction():
        cycles = materialize(
            checkpoints.simulate_daily_cycles(envelopes, warehouse.read(CHECKPOINTS))
        )
        progress = cycles.groupBy("restaurant_id").agg(
            F.sum("accepted").alias("synced"),
            F.max(checkpoints.stored_position()).alias("newest"),
        )
        record_progress(warehouse, with_restaurant_names(warehouse, progress), now)
    return cycles


def with_restaurant_names(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Add each restaurant's ``name`` from the restaurants table."""
    names = warehouse.read(RESTAURANTS).select("restaurant_id", "name")
    return df.join(names, "restaurant_id", "left")


def reset_checkpoints(
    warehouse: Warehouse,
    now: datetime,
    restaurant_ids: RestaurantIds = None,
    dry_run: bool = False,
) -> DataFrame:
    """Reset checkpoints to their initial position so the next sync reads the full order list."""
    with warehouse.transaction():
        updates = checkpoints.reset(
            filter_by_restaurants(warehouse.read(CHECKPOINTS), restaurant_ids), now
        )
        return updates if dry_run else warehouse.upsert(CHECKPOINTS, updates)


def rewind_checkpoints(
    warehouse: Warehouse,
    target: datetime,
    now: datetime,
    restaurant_ids: RestaurantIds = None,
    dry_run: bool = False,
) -> DataFrame:
    """Rewind checkpoints so the next sync reloads orders from ``target`` onward."""
    with warehouse.transaction():
        updates = materialize(
            checkpoints.rewind_before(
                *_read_checkpoints_and_orders(warehouse, restaurant_ids), target, now
            )
        )
        if not dry_run:
            warehouse.upsert(CHECKPOINTS, updates)
    return updates


def set_to_first_order(
    warehouse: Warehouse,
    day: date,
    now: datetime,
    restaurant_ids: RestaurantIds = None,
    dry_run: bool = False,
) -> DataFrame:
    """Set checkpoints to the first order on or after ``day``.

    Return all selected checkpoints, including unchanged ones, sorted by restaurant name.
    """
    with warehouse.transaction():
        result = materialize(
            checkpoints.reset_to_first_order(
                *_read_checkpoints_and_orders(warehouse, restaurant_ids), day, now
            )
        )
        if not dry_run:
            warehouse.upsert(CHECKPOINTS, result.filter("updated"))
    return result.orderBy("restaurant_name", "restaurant_id")


def migrate_page_trackers(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Migrate each page tracker to a checkpoint at the restaurant's latest stored order.

    If the tracker table does not exist, create an initial checkpoint for restaurants without one.
    """
    with warehouse.transaction():
        warehouse.create(CHECKPOINTS)
        if not warehouse.has(PAGE_TRACKERS):
            initial = checkpoints.create_initial_checkpoints(
                warehouse.read(RESTAURANTS), now
            )
            return warehouse.insert_absent(CHECKPOINTS, initial)
        trackers = warehouse.read(PAGE_TRACKERS)
        orders = warehouse.read(ORDERS)
        return warehouse.upsert(
            CHECKPOINTS,
            checkpoints.checkpoints_from_page_trackers(trackers, orders, now),
        )


def _read_checkpoints_and_orders(
    warehouse: Warehouse, restaurant_ids: RestaurantIds
) -> list[DataFrame]:
    """Read the checkpoints and orders tables, filtered to the given restaurants."""
    return [
        filter_by_restaurants(warehouse.read(table), restaurant_ids)
        for table in (CHECKPOINTS, ORDERS)
    ]
