"""Sync checkpoints: the (date, id) high-water mark of loaded orders for each restaurant.

Functions that update checkpoints return only the affected rows, so callers can inspect them
first or upsert them without touching other restaurants.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.orders import order_sort_key
from tillhouse.functions.times import truncate_to_day, timestamp_literal
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize

# Initial checkpoint position for a restaurant with no loaded orders.
START_DATE = datetime(1900, 1, 1)
START_ID = 0


def start_position() -> Column:
    return F.struct(
        timestamp_literal(START_DATE).alias("creation_date"),
        F.lit(START_ID).cast("bigint").alias("order_id"),
    )


def stored_position() -> Column:
    """Return the row's checkpoint as a struct comparable with `order_sort_key`, or null if unset."""
    return F.expr(
        "if(last_order_id IS NULL, NULL,"
        " struct(last_order_date AS creation_date, last_order_id AS order_id))"
    )


def with_checkpoint(
    orders: DataFrame, checkpoints: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add the restaurant's checkpoint and an ``is_covered`` flag for orders at or before it.

    ``like`` is a cheaper DataFrame to sample the orders' restaurant ids from, as in `lookup`.
    """
    positions = checkpoints.select("restaurant_id", "last_order_id", "last_order_date")
    is_covered = F.coalesce(order_sort_key() <= stored_position(), F.lit(False))
    joined = lookup(orders, positions, "restaurant_id", "order_id", like=like)
    return joined.withColumn("is_covered", is_covered)


def create_initial_checkpoints(restaurants: DataFrame, now: datetime) -> DataFrame:
    """Create a checkpoint at the start position for each restaurant."""
    initial = restaurants.selectExpr(
        "restaurant_id", "name AS restaurant_name", "0L AS total_orders_synced"
    )
    return reset(initial, now)


def reset(checkpoints: DataFrame, now: datetime) -> DataFrame:
    """Reset the checkpoints to the start position, preserving their order counts."""
    return _set_position(checkpoints, start_position(), now)


def summarize_progress(orders: DataFrame) -> DataFrame:
    """Return the loaded order count and latest order position for each restaurant."""
    return orders.groupBy("restaurant_id").agg(
        F.count("*").alias("synced"), F.max(order_sort_key()).alias("newest")
    )


def advance_by_progress(
    checkpoints: DataFrame,
    progress: DataFrame,
    now: datetime,
    only_forward: bool = True,
) -> DataFrame:
    """Return the post-load checkpoints for the restaurants in ``progress``.

    ``progress`` must have ``restaurant_id``, ``name``, ``synced`` and ``newest``; other columns
    are passed through. ``created`` flags new checkpoints and ``advanced`` flags those that moved.
    The count increases only when the checkpoint moves, so reloading a batch is idempotent.
    """
    old_position = F.coalesce(stored_position(), start_position())
    should_advance = F.col("newest").isNotNull()
    if only_forward:
        should_advance &= F.col("newest") > old_position
    flagged = progress.join(checkpoints, "restaurant_id", "left").withColumns(
        {
            "created": F.col("last_order_id").isNull(),
            "advanced": should_advance,
            "restaurant_name": F.coalesce("restaurant_name", "name"),
            "total_orders_synced": F.zeroifnull("total_orders_synced")
            + F.when(should_advance, F.col("synced")).otherwise(0),
        }
    )
    new_position = F.when(F.col("advanced"), F.col("newest")).otherwise(old_position)
    return _set_position(flagged, new_position, now).drop("name", "newest")


def rewind_before(
    checkpoints: DataFrame, orders: DataFrame, target: datetime, now: datetime
) -> DataFrame:
    """Set each checkpoint to the restaurant's last order before ``target``, or to the start."""
    is_before = F.col("creation_date") < timestamp_literal(target)
    rewind_stats = orders.groupBy("restaurant_id").agg(
        F.max(F.when(is_before, order_sort_key())).alias("last_before"),
        F.count_if(~is_before).alias("orders_to_resync"),
    )
    joined = checkpoints.join(rewind_stats, "restaurant_id", "left").withColumns(
        {
            "previous_order_id": F.col("last_order_id"),
            "orders_to_resync": F.zeroifnull("orders_to_resync"),
        }
    )
    return _set_position(joined, F.coalesce("last_before", start_position()), now).drop(
        "last_before"
    )


def reset_to_first_order(
    checkpoints: DataFrame, orders: DataFrame, day: date, now: datetime
) -> DataFrame:
    """Set each checkpoint to the restaurant's first order on or after ``day``, if it has one.

    These checkpoints are flagged ``updated`` and recount the restaurant's orders up to that id.
    """
    first_orders = (
        orders.filter(
            F.col("creation_date") >= timestamp_literal(datetime.combine(day, time.min))
        )
        .groupBy("restaurant_id")
        .agg(F.min(order_sort_key()).alias("first"))
    )
    order_counts = (
        lookup(orders, first_orders, "restaurant_id", "order_id", "inner")
        .filter("order_id <= first.order_id")
        .groupBy("restaurant_id", "first")
        .agg(F.count("*").alias("up_to_first"))
    )
    joined = checkpoints.join(order_counts, "restaurant_id", "left").withColumns(
        {
            "updated": F.col("first").isNotNull(),
            "total_orders_synced": F.coalesce("up_to_first", "total_orders_synced"),
        }
    )
    updated = _set_position(joined, F.coalesce("first", stored_position()), now)
    return updated.drop("first", "up_to_first")


def checkpoints_from_page_trackers(
    trackers: DataFrame, orders: DataFrame, now: datetime
) -> DataFrame:
    """Create a checkpoint at the latest stored order for each restaurant with a page tracker."""
    order_stats = orders.groupBy("restaurant_id").agg(
        F.max(F.when(F.col("creation_date").isNotNull(), order_sort_key())).alias(
            "newest"
        ),
        F.count("*").alias("total_orders_synced"),
    )
    joined = (
        trackers.select("restaurant_id", "restaurant_name")
        .join(order_stats, "restaurant_id", "left")
        .fillna({"total_orders_synced": 0})
    )
    return _set_position(joined, F.coalesce("newest", start_position()), now).drop(
        "newest"
    )


def simulate_daily_cycles(envelopes: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Simulate one sync per ``fetched_at`` day: accepted and skipped counts, and end checkpoint.

    Checkpoints are monotonic, so each cycle starts from a running maximum over the preceding
    days. This allows all cycles to be computed at once rather than sequentially.
    """
    cycle_key = ["restaurant_id", "cycle_day"]
    candidates = materialize(
        envelopes.select(
            "restaurant_id",
            truncate_to_day("fetched_at").alias("cycle_day"),
            "creation_date",
            "order_id",
        ).distinct()
    )
    prior_days_window = (
        Window.partitionBy("restaurant_id")
        .orderBy("cycle_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cycle_start_position = F.greatest(
        F.coalesce(stored_position(), start_position()),
        F.max("newest").over(prior_days_window),
    )
    cycles = (
        candidates.groupBy(cycle_key)
        .agg(F.max(order_sort_key()).alias("newest"))
        .join(checkpoints, "restaurant_id", "left")
        .withColumn("at_start", cycle_start_position)
        .select(
            *cycle_key, "at_start", F.greatest("at_start", "newest").alias("at_end")
        )
    )
    is_accepted = order_sort_key() > F.col("at_start")
    return (
        lookup(candidates, cycles, cycle_key, "order_id", "inner")
        .groupBy(cycle_key)
        .agg(
            F.count_if(is_accepted).alias("accepted"),
            F.count_if(~is_accepted).alias("skipped"),
            F.max("at_end.order_id").alias("last_order_id"),
            F.max("at_end.creation_date").alias("last_order_date"),
        )
    )


def _set_position(checkpoints: DataFrame, position: Column, now: datetime) -> DataFrame:
    return checkpoints.withColumns(
        {
            "last_order_id": position["order_id"],
            "last_order_date": position["creation_date"],
            "last_sync_date": timestamp_literal(now),
        }
    )
