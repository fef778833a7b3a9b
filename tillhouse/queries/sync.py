"""Queries that scan order lists, run sync cycles and maintain sync checkpoints."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import list_scan
from tillhouse.operators.audits import checkpoint_lag
from tillhouse.plans import checkpoints
from tillhouse.plans.sync import build_cycle_report, resync, run_sync_cycle
from tillhouse.queries.inputs import (
    LOAD_TIME,
    REPORT_TIME,
    read_current_lists,
    read_envelopes,
    read_pages,
    read_table,
    create_seeded_warehouse,
)
from tillhouse.sources.envelopes import select_envelope_fields, parse_valid_envelopes
from tillhouse.sources.scratch import materialize
from tillhouse.tables import CHECKPOINTS, OPERATIONAL_TABLES, ORDERS, PAGE_TRACKERS

_CHECKPOINT_COLUMNS = ["last_order_id", "last_order_date", "total_orders_synced"]


def order_sync_cycle(
    spark: SparkSession, data_dir: str, duplicate_checks: bool = False
) -> DataFrame:
    """Run one complete sync cycle and report each restaurant's counts and checkpoint."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, *OPERATIONAL_TABLES, CHECKPOINTS
    )
    pages = read_current_lists(spark, data_dir)
    envelopes = read_envelopes(spark, data_dir)
    report = run_sync_cycle(warehouse, pages, envelopes, LOAD_TIME, duplicate_checks)
    return report.select("restaurant_id", "synced", "failed", *_CHECKPOINT_COLUMNS)


def order_sync_cycle_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sync cycle with duplicate checks enabled, loading only previously unseen orders."""
    return order_sync_cycle(spark, data_dir, duplicate_checks=True)


def sync_cycle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sync cycle with duplicate checks and report its page and order counts, with totals."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, *OPERATIONAL_TABLES, CHECKPOINTS
    )
    pages = read_current_lists(spark, data_dir)
    envelopes = read_envelopes(spark, data_dir)
    run_sync_cycle(warehouse, pages, envelopes, LOAD_TIME, duplicate_checks=True)
    return build_cycle_report(warehouse, LOAD_TIME)


def full_resync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload every listed order and report each restaurant's counts and new checkpoint."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, *OPERATIONAL_TABLES, CHECKPOINTS
    )
    pages = read_current_lists(spark, data_dir)
    envelopes = read_envelopes(spark, data_dir)
    report = resync(warehouse, pages, envelopes, LOAD_TIME)
    return report.select(
        "restaurant_id", "listed", "synced", "failed", "reloaded", *_CHECKPOINT_COLUMNS
    )


def new_orders_since_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed orders newer than their restaurant's checkpoint, flagged if already stored."""
    return list_scan.orders_past_checkpoint(*_read_sync_inputs(spark, data_dir))


def orders_missed_by_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed orders that precede the checkpoint but were never stored, so need a resync."""
    return list_scan.find_missed_orders(*_read_sync_inputs(spark, data_dir))


def early_stop_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that a sync with duplicate checks would fetch."""
    orders = read_table(spark, data_dir, ORDERS)
    return list_scan.orders_to_fetch(
        *_read_lists_and_checkpoints(spark, data_dir), stored_orders=orders
    )


def page_limited_sync_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each restaurant's scan results for a quick sync limited to the first five pages."""
    return list_scan.scan_report(
        *_read_lists_and_checkpoints(spark, data_dir), list_scan.QUICK_SYNC
    )


def checkpoint_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all checkpoints after advancing them past the landed envelopes."""
    warehouse = create_seeded_warehouse(spark, data_dir, CHECKPOINTS)
    batch = parse_valid_envelopes(
        read_envelopes(spark, data_dir), select_envelope_fields("restaurant")
    )
    updates = checkpoints.advance_checkpoints(warehouse, materialize(batch), LOAD_TIME)
    return (
        warehouse.read(CHECKPOINTS)
        .select("restaurant_id", *_CHECKPOINT_COLUMNS)
        .join(
            updates.select("restaurant_id", "created", "advanced"),
            "restaurant_id",
            "left",
        )
        .fillna({"total_orders_synced": 0, "created": False, "advanced": False})
    )


def sync_cycles_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed envelopes as one sync cycle per day and report each cycle."""
    warehouse = create_seeded_warehouse(spark, data_dir, CHECKPOINTS)
    backlog = parse_valid_envelopes(read_envelopes(spark, data_dir), {})
    return checkpoints.replay_daily_cycles(warehouse, backlog, LOAD_TIME)


def checkpoint_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate restaurants still using page trackers to checkpoints, and return all checkpoints."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, PAGE_TRACKERS, ORDERS, CHECKPOINTS
    )
    migrated = checkpoints.migrate_page_trackers(warehouse, LOAD_TIME)
    return (
        warehouse.read(CHECKPOINTS)
        .select("restaurant_id", "restaurant_name", *_CHECKPOINT_COLUMNS)
        .join(
            migrated.selectExpr("restaurant_id", "true AS migrated"),
            "restaurant_id",
            "left",
        )
        .fillna({"migrated": False})
    )


def checkpoint_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset all checkpoints so that the next cycle scans the full order lists."""
    warehouse = create_seeded_warehouse(spark, data_dir, CHECKPOINTS)
    return checkpoints.reset_checkpoints(warehouse, LOAD_TIME).select(
        "restaurant_id", *_CHECKPOINT_COLUMNS
    )


def checkpoint_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each restaurant's checkpoint with its stored orders to see if it needs repair."""
    return checkpoint_lag(
        read_table(spark, data_dir, CHECKPOINTS), read_table(spark, data_dir, ORDERS)
    )


def checkpoint_rewind(
    spark: SparkSession, data_dir: str, days_back: int = 30
) -> DataFrame:
    """Rewind checkpoints to ``days_back`` days before report time and count orders to resync."""
    warehouse = create_seeded_warehouse(spark, data_dir, CHECKPOINTS, ORDERS)
    target_time = REPORT_TIME - timedelta(days=days_back)
    return checkpoints.rewind_checkpoints(warehouse, target_time, REPORT_TIME).select(
        "restaurant_id", "previous_order_id", *_CHECKPOINT_COLUMNS, "orders_to_resync"
    )


def checkpoint_to_first_order_of_day(
    spark: SparkSession, data_dir: str, day: date = date(2025, 1, 1)
) -> DataFrame:
    """Set each checkpoint to the first order on or after ``day`` and recount synced orders."""
    warehouse = create_seeded_warehouse(spark, data_dir, CHECKPOINTS, ORDERS)
    return checkpoints.set_to_first_order(warehouse, day, LOAD_TIME).select(
        "restaurant_id", "restaurant_name", *_CHECKPOINT_COLUMNS, "updated"
    )


def _read_lists_and_checkpoints(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the current order lists and the sync checkpoints."""
    return read_current_lists(spark, data_dir), read_table(spark, data_dir, CHECKPOINTS)


def _read_sync_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the pages from all polls, the checkpoints and the stored orders."""
    table_dfs = [read_table(spark, data_dir, table) for table in (CHECKPOINTS, ORDERS)]
    return [read_pages(spark, data_dir), *table_dfs]
