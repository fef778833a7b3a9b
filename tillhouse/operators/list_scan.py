"""Determine how much of each restaurant's order list a sync needs to read.

A list is read newest first until it reaches known orders. This sequential logic is expressed with
running sums: the running count of new entries is constant across consecutive known entries, so it
serves as a grouping key for each run. The stop position is the minimum over the qualifying runs.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.orders import order_sort_key
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.checkpoints import with_checkpoint
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ordering import Ordering
from tillhouse.sources.pages import (
    explode_entries,
    get_failed_pages,
    get_listed_orders,
    parse_pages,
)
from tillhouse.sources.scratch import materialize

# Orders placed before this time are not synced.
SYNC_CUTOFF = datetime(2020, 1, 1)

_LIST_ORDERING = Ordering(
    by=["restaurant_id"], order=["page_index", "page_id", "position"]
)


@dataclass(frozen=True)
class StopRules:
    """Conditions for stopping a list scan early. Set a rule to None to disable it.

    known_in_a_row: stop after this many consecutive known entries.
    from_checkpoint: only count known entries from the checkpoint's order onward.
    horizon: stop at the first entry dated before this cutoff.
    last_page: maximum page index to read.
    """

    known_in_a_row: int | None = 10
    from_checkpoint: bool = True
    horizon: datetime | None = SYNC_CUTOFF
    last_page: int | None = None


REGULAR_SYNC = StopRules()
QUICK_SYNC = StopRules(from_checkpoint=False, horizon=None, last_page=5)
FULL_SCAN = StopRules(known_in_a_row=None, horizon=None)


def scan_lists(
    pages: DataFrame,
    checkpoints: DataFrame,
    rules: StopRules = REGULAR_SYNC,
    stored_orders: DataFrame | None = None,
) -> DataFrame:
    """Return the rows a sync reads from each list, including the row that ends the scan.

    A failed request is skipped, while any other empty page ends the list. Both appear as a row
    with a null ``position``. Added columns:

    is_order: the entry has an id and a date not before the cutoff. Only these entries are
        fetched or counted.
    list_position: the running count of ``is_order`` entries.
    is_known: the checkpoint covers the entry. Passing ``stored_orders`` enables duplicate
        checks, which also flag stored orders and those seen earlier in the list.
    is_stop: the entry completes the required run of known entries.
    is_failed: the row is a failed request.
    ends_list: the row is an empty page, or an entry dated before the cutoff.
    """
    entries = _entries_with_running_counts(pages, checkpoints, rules, stored_orders)
    reachable = entries.filter("ends_so_far = int(ends_list)")
    return (
        lookup(
            reachable,
            _find_known_run_stops(reachable, rules),
            "restaurant_id",
            "page_id",
            like=pages,
        )
        .filter("stop IS NULL OR list_position - int(is_order) < stop")
        .selectExpr(
            *_LIST_ORDERING.by,
            *_LIST_ORDERING.order,
            "order_id",
            "creation_date",
            "is_order",
            "list_position",
            "is_known",
            "list_position <=> stop AS is_stop",
            "is_failed",
            "ends_list",
        )
    )


def should_fetch(check_duplicates: bool) -> Column:
    """Return a predicate for entries to fetch. Known ones are skipped only by duplicate checks."""
    return F.col("is_order") & ~F.col("is_known" if check_duplicates else "is_stop")


def find_completed_scans(
    pages: DataFrame, checkpoints: DataFrame, rules: StopRules
) -> DataFrame:
    """Return the restaurants whose scan hits a stop rule or the list's end within ``pages``."""
    entries = _entries_with_running_counts(
        pages, checkpoints, rules, stored_orders=None
    )
    ended_lists = entries.filter("ends_list").select("restaurant_id")
    return ended_lists.union(
        _find_known_run_stops(entries, rules).select("restaurant_id")
    ).distinct()


def orders_to_fetch(
    pages: DataFrame,
    checkpoints: DataFrame,
    rules: StopRules = REGULAR_SYNC,
    stored_orders: DataFrame | None = None,
) -> DataFrame:
    """Return the entries to fetch details for. Pass ``stored_orders`` to skip known entries."""
    scanned = scan_lists(pages, checkpoints, rules, stored_orders)
    return scanned.filter(should_fetch(stored_orders is not None)).select(
        "restaurant_id", "order_id", "creation_date", "list_position"
    )


def scan_report(
    pages: DataFrame, checkpoints: DataFrame, rules: StopRules
) -> DataFrame:
    """Report pages started, new and known entry counts, and the latest new order per restaurant."""
    is_new = F.expr("is_order AND NOT is_known")
    scan_stats = (
        scan_lists(pages, checkpoints, rules)
        .groupBy("restaurant_id")
        .agg(
            F.count_if(F.col("position") == 1).alias("pages_read"),
            F.count_if(is_new).alias("new_orders"),
            F.count_if("is_known").alias("skipped"),
            F.max(F.when(is_new, order_sort_key())).alias("newest"),
        )
    )
    restaurants = pages.select("restaurant_id").distinct()
    return restaurants.join(scan_stats, "restaurant_id", "left").selectExpr(
        "restaurant_id",
        "zeroifnull(pages_read) AS pages_read",
        "zeroifnull(new_orders) AS new_orders",
        "zeroifnull(skipped) AS skipped",
        "newest.order_id AS most_recent_order_id",
        "newest.creation_date AS most_recent_date",
    )


def orders_past_checkpoint(
    pages: DataFrame,
    checkpoints: DataFrame,
    orders: DataFrame,
    cutoff: datetime = SYNC_CUTOFF,
) -> DataFrame:
    """Return listed orders not covered by their checkpoint, with an ``already_stored`` flag."""
    stored_ids = orders.selectExpr("order_id", "true AS already_stored")
    return (
        _entries_since(pages, checkpoints, cutoff)
        .filter("NOT is_covered")
        .join(stored_ids, "order_id", "left")
        .select("restaurant_id", "order_id", "creation_date", "already_stored")
        .fillna({"already_stored": False})
    )


def find_missed_orders(
    pages: DataFrame,
    checkpoints: DataFrame,
    orders: DataFrame,
    cutoff: datetime = SYNC_CUTOFF,
) -> DataFrame:
    """Return listed orders that are covered by a checkpoint but were never stored."""
    return (
        _entries_since(pages, checkpoints, cutoff)
        .filter("is_covered")
        .join(orders, "order_id", "anti")
        .select("restaurant_id", "order_id", "creation_date", "last_order_date")
    )


def _entries_since(
    pages: DataFrame, checkpoints: DataFrame, cutoff: datetime
) -> DataFrame:
    recent = get_listed_orders(pages).filter(
        F.col("creation_date") >= timestamp_literal(cutoff)
    )
    return with_checkpoint(recent, checkpoints, like=pages)


def _entries_with_running_counts(
    pages: DataFrame,
    checkpoints: DataFrame,
    rules: StopRules,
    stored_orders: DataFrame | None,
) -> DataFrame:
    """Return every entry with its flags and their running counts in list order."""
    if rules.last_page is not None:
        pages = pages.filter(F.col("page_index") <= rules.last_page)
    has_id_and_date = F.expr("order_id IS NOT NULL AND creation_date IS NOT NULL")
    is_too_old = F.lit(False)
    if rules.horizon is not None:
        is_too_old = has_id_and_date & (
            F.col("creation_date") < timestamp_literal(rules.horizon)
        )
    parsed = explode_entries(parse_pages(pages).distinct()).withColumn(
        "is_failed", F.lit(False)
    )
    failed = get_failed_pages(pages).withColumn("is_failed", F.lit(True))
    entries = parsed.unionByName(failed, allowMissingColumns=True).withColumn(
        "is_order", has_id_and_date & ~is_too_old
    )
    if stored_orders is None:
        entries = entries.withColumn("is_duplicate", F.lit(False))
    else:
        entries = _flag_duplicates(materialize(entries), stored_orders)

    ends_list = (F.col("position").isNull() & ~F.col("is_failed")) | is_too_old
    flagged = with_checkpoint(entries, checkpoints, like=pages).select(
        *_LIST_ORDERING.by,
        *_LIST_ORDERING.order,
        "order_id",
        "creation_date",
        "is_order",
        "is_failed",
        F.expr("is_order AND (is_covered OR is_duplicate) AS is_known"),
        F.expr("is_order AND order_id <=> last_order_id AS is_checkpoint"),
        ends_list.alias("ends_list"),
    )
    return _LIST_ORDERING.running_sums(
        _LIST_ORDERING.split(flagged),
        list_position=F.expr("int(is_order)"),
        fresh_so_far=F.expr("int(is_order AND NOT is_known)"),
        checkpoints_so_far=F.expr("int(is_checkpoint)"),
        ends_so_far=F.expr("int(ends_list)"),
    )


def _flag_duplicates(entries: DataFrame, stored_orders: DataFrame) -> DataFrame:
    listed_orders = entries.filter("is_order")
    sort_key = F.struct(*_LIST_ORDERING.order)
    order_ids = listed_orders.select("order_id").distinct()
    stored_matches = stored_orders.join(order_ids, "order_id", "semi")
    first_occurrences = (
        listed_orders.groupBy("restaurant_id", "order_id")
        .agg(F.min(sort_key).alias("first_place"))
        .join(
            stored_matches.selectExpr("order_id", "true AS stored"), "order_id", "left"
        )
    )
    is_duplicate = F.col("stored").isNotNull() | (sort_key > F.col("first_place"))
    joined = lookup(
        entries, first_occurrences, ["restaurant_id", "order_id"], "page_id"
    )
    return joined.withColumn("is_duplicate", is_duplicate)


def _find_known_run_stops(entries: DataFrame, rules: StopRules) -> DataFrame:
    """Find each restaurant's ``stop``, if any: where a run of known entries first hits the limit."""
    known_entries = entries.filter(
        F.col("is_known") & F.lit(rules.known_in_a_row is not None)
    )
    if rules.from_checkpoint:
        known_entries = known_entries.filter("checkpoints_so_far > 0")
    min_run_length = F.lit(rules.known_in_a_row)
    return (
        known_entries.groupBy("restaurant_id", "fresh_so_far")
        .agg(F.min("list_position").alias("start"), F.count("*").alias("length"))
        .filter(F.col("length") >= min_run_length)
        .groupBy("restaurant_id")
        .agg((F.min("start") + min_run_length - 1).alias("stop"))
    )
