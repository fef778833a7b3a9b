"""Maintain the processing ledger."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.orders import filter_sales
from tillhouse.operators.ledger import (
    METRIC_TYPES,
    build_ledger_entries,
    find_pending_work,
)
from tillhouse.sources.keys import KeySet
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import LEDGER, ORDERS


def mark_processed(
    warehouse: Warehouse,
    now: datetime,
    orders: DataFrame | None = None,
    fact_types: Sequence[str] = METRIC_TYPES,
) -> DataFrame:
    """Append and return missing ledger entries for the sales in ``orders`` (all by default)."""
    with warehouse.transaction():
        if orders is None:
            orders, entries = warehouse.read(ORDERS), warehouse.read(LEDGER)
        else:
            entries = warehouse.read(LEDGER, orders.select("order_id"))
        return append_ledger_entries(
            warehouse, find_pending_work(filter_sales(orders), entries, fact_types), now
        )


def append_ledger_entries(
    warehouse: Warehouse, pending: DataFrame, now: datetime
) -> DataFrame:
    """Record each order and ``fact_type`` pair as processed. None may already be in the ledger."""
    with warehouse.transaction():
        return warehouse.append(
            LEDGER,
            build_ledger_entries(pending, warehouse.greatest(LEDGER, "mark_id"), now),
        )


def delete_ledger_entries(
    warehouse: Warehouse, orders: DataFrame, fact_type: str | None = None
) -> None:
    """Delete the orders' entries for one or all fact types so that a catch-up reprocesses them."""
    order_ids = KeySet(materialize(orders.select("order_id").distinct()))
    keep_condition = (
        F.lit(False) if fact_type is None else F.col("fact_type") != fact_type
    )
    with warehouse.transaction():
        warehouse.rewrite(
            LEDGER, order_ids, warehouse.read(LEDGER, order_ids).filter(keep_condition)
        )
