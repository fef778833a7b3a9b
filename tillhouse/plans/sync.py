"""The sync cycle: scan each restaurant's order list, load its orders and advance its checkpoint.

Data and checkpoints are committed atomically. An interrupted cycle changes nothing, and the next
cycle picks up the same orders.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_or_zero
from tillhouse.functions.orders import order_sort_key
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.facts import order_rejection_reason
from tillhouse.operators.list_scan import (
    REGULAR_SYNC,
    FULL_SCAN,
    StopRules,
    should_fetch,
    scan_lists,
)
from tillhouse.operators.lookup import lookup
from tillhouse.plans.checkpoints import (
    RestaurantIds,
    filter_by_restaurants,
    record_progress,
    reset_checkpoints,
    with_restaurant_names,
)
from tillhouse.plans.star import ensure_star_schema, load_envelopes
from tillhouse.session import run_concurrently
from tillhouse.sources.envelopes import parse_envelopes
from tillhouse.sources.keys import KeySet
from tillhouse.sources.scratch import materialize, materialize_result
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    CHECKPOINTS,
    CYCLE_COUNTS,
    CYCLE_REPORTS,
    FAILED_ORDERS,
    FAILED_PAGES,
    ORDERS,
)


def run_sync_cycle(
    warehouse: Warehouse,
    pages: DataFrame,
    envelopes: DataFrame,
    now: datetime,
    duplicate_checks: bool = False,
    rules: StopRules = REGULAR_SYNC,
    whole_scans_only: bool = False,
) -> DataFrame:
    """Sync every restaurant in ``pages`` and return its counts and new checkpoint.

    Without ``duplicate_checks``, existing orders listed before the scan's stop position are
    reloaded to pick up changes. With it, only new orders are loaded.

    With ``whole_scans_only`` (implied by a page limit in ``rules``), a checkpoint advances only if
    the scan reached a stop condition or the end of the list with no failed pages. The checkpoint
    then never skips an unread order, and a later cycle picks up the rest.
    """
    whole_scans_only |= rules.last_page is not None

    def run_cycle() -> DataFrame:
        with warehouse.transaction():
            progress = _load_listed_orders(
                warehouse, pages, envelopes, now, duplicate_checks, rules
            )
            if whole_scans_only:
                progress = progress.withColumn(
                    "newest", F.expr("if(is_whole, newest, NULL)")
                )
            return record_progress(warehouse, progress, now)

    return materialize_result(warehouse.spark, run_cycle)


def resync(
    warehouse: Warehouse,
    pages: DataFrame,
    envelopes: DataFrame,
    now: datetime,
    restaurant_ids: RestaurantIds = None,
) -> DataFrame:
    """Reset checkpoints and reload every listed order for the given restaurants (default: all)."""
    pages = filter_by_restaurants(pages, restaurant_ids)

    def run_cycle() -> DataFrame:
        with warehouse.transaction():
            reset_checkpoints(warehouse, now, restaurant_ids)
            progress = _load_listed_orders(
                warehouse, pages, envelopes, now, False, FULL_SCAN
            )
            return record_progress(warehouse, progress, now, only_forward=False)

    return materialize_result(warehouse.spark, run_cycle)


def build_cycle_report(warehouse: Warehouse, cycle_time: datetime) -> DataFrame:
    """Return the counts recorded at ``cycle_time``, plus a totals row with a null restaurant."""
    cycle_counts = warehouse.read(CYCLE_REPORTS).filter(
        F.col("cycle_time") == timestamp_literal(cycle_time)
    )
    totals = cycle_counts.agg(*[sum_or_zero(name).alias(name) for name in CYCLE_COUNTS])
    return cycle_counts.drop("cycle_time").unionByName(totals, allowMissingColumns=True)


def _load_listed_orders(
    warehouse: Warehouse,
    pages: DataFrame,
    envelopes: DataFrame,
    now: datetime,
    duplicate_checks: bool,
    rules: StopRules,
) -> DataFrame:
    """Load the listed orders and return each restaurant's counts and latest synced order."""
    spark = warehouse.spark
    stored_orders = warehouse.read(ORDERS)

    def read_responses() -> tuple[DataFrame, DataFrame, DataFrame]:
        checkpoints = warehouse.read(CHECKPOINTS)
        scanned = scan_lists(
            pages, checkpoints, rules, stored_orders if duplicate_checks else None
        )
        scanned = scanned.withColumn("is_fetched", should_fetch(duplicate_checks))
        scanned = materialize(scanned, packed=True)
        order_ids = KeySet(
            materialize(scanned.filter("is_fetched").select("order_id").distinct())
        )
        parsed = materialize(
            _parse_requested_envelopes(envelopes, order_ids), packed=True
        )
        return scanned, parsed, warehouse.read(ORDERS, order_ids)

    def record_outcomes() -> DataFrame:
        outcomes = materialize(
            _get_load_outcomes(scanned.filter("is_fetched"), parsed, matched_orders),
            packed=True,
        )
        progress = materialize(_summarise_sync_progress(pages, scanned, outcomes))
        attempted_keys = outcomes.select(FAILED_ORDERS.key)
        failures = (
            outcomes.filter("NOT is_synced")
            .select(*FAILED_ORDERS.key, "reason")
            .distinct()
        )
        audit_columns = {"cycle_time": timestamp_literal(now)}
        run_concurrently(
            spark,
            lambda: warehouse.rewrite(FAILED_ORDERS, attempted_keys, failures),
            lambda: warehouse.upsert(
                CYCLE_REPORTS, progress.withColumns(audit_columns)
            ),
            lambda: warehouse.insert_absent(
                FAILED_PAGES, scanned.filter("is_failed").withColumns(audit_columns)
            ),
        )
        return progress

    (scanned, parsed, matched_orders), _ = run_concurrently(
        spark, read_responses, lambda: ensure_star_schema(warehouse, now)
    )
    progress, _ = run_concurrently(
        spark, record_outcomes, lambda: load_envelopes(warehouse, parsed, now)
    )
    return with_restaurant_names(
        warehouse, progress.withColumnRenamed("loaded", "synced")
    )


def _parse_requested_envelopes(envelopes: DataFrame, order_ids: KeySet) -> DataFrame:
    """Parse the envelopes for ``order_ids`` in the same tasks that read them."""
    # Duplicates of a fetch differ only in their input split.
    envelopes_with_split = envelopes.withColumn("split", F.spark_partition_id())
    return parse_envelopes(
        order_ids.matching(envelopes_with_split, ["fetch_id", "split"]).drop("split")
    )


def _get_load_outcomes(
    entries: DataFrame, parsed: DataFrame, stored_orders: DataFrame
) -> DataFrame:
    """Return each list entry with its load status and, on failure, its latest fetch's error."""
    fetch_outcomes = parsed.groupBy(F.col("requested_order_id").alias("order_id")).agg(
        F.bool_or(F.isnull("reason")).alias("is_synced"),
        F.bool_or(F.isnull("reason") & F.isnull(order_rejection_reason())).alias(
            "is_sound"
        ),
        F.max_by("reason", "fetch_id").alias("reason"),
    )
    orders = fetch_outcomes.join(
        stored_orders.selectExpr("order_id", "true AS was_stored"), "order_id", "left"
    )
    return lookup(
        entries, orders, "order_id", ["restaurant_id", "list_position"]
    ).fillna({"is_synced": False, "was_stored": False, "reason": "no_envelope"})


def _summarise_sync_progress(
    pages: DataFrame, scanned: DataFrame, outcomes: DataFrame
) -> DataFrame:
    is_synced = F.col("is_synced")
    count_conditions = {
        "pages_read": F.col("position") == 1,
        "failed_pages": F.col("is_failed"),
        "skipped": F.col("is_order") & ~F.col("is_fetched"),
        "listed": F.col("is_fetched"),
        "loaded": is_synced,
        "failed": ~is_synced,
        "reloaded": is_synced & F.col("was_stored"),
        "star_loaded": F.col("is_sound"),
    }
    entries = outcomes.unionByName(
        scanned.filter("NOT is_fetched"), allowMissingColumns=True
    )
    progress = entries.groupBy("restaurant_id").agg(
        *[
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ],
        F.expr("any(is_stop OR ends_list) AND NOT any(is_failed) AS is_whole"),
        F.max(F.when(is_synced, order_sort_key())).alias("newest"),
    )
    restaurants = pages.select("restaurant_id").distinct()
    defaults = {**dict.fromkeys(count_conditions, 0), "is_whole": False}
    return restaurants.join(progress, "restaurant_id", "left").fillna(defaults)
