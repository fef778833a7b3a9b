"""Processing ledger with one entry per order and fact table it has been loaded into."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import timestamp_literal

RESTAURANT_METRICS = "restaurant_metrics"
CUSTOMER_METRICS = "customer_metrics"
METRIC_TYPES = (RESTAURANT_METRICS, CUSTOMER_METRICS)
FACT_TYPES = (*METRIC_TYPES, "orders", "payments")


def filter_processed(orders: DataFrame, ledger: DataFrame, fact_type: str) -> DataFrame:
    """Return the orders that have a ledger entry for ``fact_type``."""
    return orders.join(get_processed_order_ids(ledger, fact_type), "order_id", "semi")


def filter_unprocessed(
    orders: DataFrame, ledger: DataFrame, fact_type: str
) -> DataFrame:
    """Return the orders that have no ledger entry for ``fact_type``."""
    return orders.join(get_processed_order_ids(ledger, fact_type), "order_id", "anti")


def get_processed_order_ids(ledger: DataFrame, fact_type: str) -> DataFrame:
    return ledger.filter(F.col("fact_type") == fact_type).select("order_id").distinct()


def find_pending_work(
    orders: DataFrame, ledger: DataFrame, fact_types: Sequence[str] = FACT_TYPES
) -> DataFrame:
    """Return one row per order and ``fact_type`` that has no ledger entry.

    The ledger is first aggregated to one row per order, so orders are shuffled once for all types.
    """
    processed_flags = [
        F.bool_or(F.col("fact_type") == fact_type) for fact_type in fact_types
    ]
    flags_by_order = ledger.groupBy("order_id").agg(
        F.array(*processed_flags).alias("done")
    )
    return (
        orders.join(flags_by_order, "order_id", "left")
        .select("*", F.posexplode(F.lit(list(fact_types))).alias("place", "fact_type"))
        .filter("done IS NULL OR NOT done[place]")
        .drop("done", "place")
    )


def build_ledger_entries(
    pending_work: DataFrame, last_mark_id: int, now: datetime
) -> DataFrame:
    """Build ledger rows with new ids from `find_pending_work` output; write without a shuffle."""
    return pending_work.sortWithinPartitions("order_id", "fact_type").select(
        (F.monotonically_increasing_id() + last_mark_id + 1).alias("mark_id"),
        "order_id",
        "restaurant_id",
        "fact_type",
        timestamp_literal(now).alias("processed_date"),
    )
