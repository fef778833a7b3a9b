"""Streams that write each order or payment exactly once.

A duplicate may arrive months after the first fetch, too late for any watermark. The output table
therefore serves as the deduplication state: each micro-batch is deduplicated by key, and only new
keys are inserted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import start_of_hour
from tillhouse.operators.facts import (
    REQUIRED_PAYMENT_COLUMNS,
    first_valid_payments,
    any_null,
)
from tillhouse.operators.merge import first_per_key
from tillhouse.sources.envelopes import select_envelope_fields, parse_valid_envelopes
from tillhouse.sources.keys import KeySet
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import start_stream
from tillhouse.tables import ID, INT, MONEY, ORDERS, TIMESTAMP, Table

NEW_ORDERS = Table(
    "new_orders",
    ["order_id"],
    {
        "order_id": ID,
        "fetch_id": ID,
        "restaurant_id": ID,
        "customer_id": ID,
        "creation_date": TIMESTAMP,
        "total": MONEY,
    },
)
LIVE_PAYMENTS = Table(
    "live_payment_facts",
    ["payment_id"],
    {
        "payment_id": ID,
        "fetch_id": ID,
        "order_id": ID,
        "restaurant_id": ID,
        "hour_start": TIMESTAMP,
        "payment_method_id": ID,
        "total_amount": MONEY,
        "payment_status": INT,
    },
)


def start_new_orders(
    warehouse: Warehouse, envelopes: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append the first valid fetch of each order to `NEW_ORDERS`, skipping existing orders."""
    orders = NEW_ORDERS.conform(
        parse_valid_envelopes(envelopes, select_envelope_fields("total"))
    )

    def apply_batch(batch: DataFrame) -> None:
        order_ids = KeySet(batch.select("order_id"))
        stored_ids, emitted_ids = (
            warehouse.read(table, order_ids).select("order_id")
            for table in (ORDERS, NEW_ORDERS)
        )
        deduplicated = first_per_key(batch, NEW_ORDERS.key, ["fetch_id"])
        warehouse.append(
            NEW_ORDERS,
            deduplicated.join(stored_ids.union(emitted_ids), "order_id", "anti"),
        )

    return start_stream(NEW_ORDERS.name, orders, warehouse, apply_batch, interval)


def start_payment_facts(
    warehouse: Warehouse, envelopes: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append the first version of each payment with all required fields to `LIVE_PAYMENTS`."""
    order_columns = ["fetch_id", "order_id", "restaurant_id", "hour_start"]
    payments = (
        parse_valid_envelopes(envelopes, select_envelope_fields("payments"))
        .withColumn("hour_start", start_of_hour("creation_date"))
        .select(
            *order_columns, F.posexplode_outer("payments").alias("position", "payment")
        )
        .select(
            *order_columns,
            "position",
            *[f"payment.{name}" for name in ("payment_id", *REQUIRED_PAYMENT_COLUMNS)],
        )
        .filter(~any_null(("payment_id", *REQUIRED_PAYMENT_COLUMNS)))
    )

    def apply_batch(batch: DataFrame) -> None:
        deduplicated = first_valid_payments(batch)
        payment_facts = deduplicated.withColumnsRenamed(
            {"amount": "total_amount", "status": "payment_status"}
        )
        warehouse.insert_absent(LIVE_PAYMENTS, payment_facts)

    return start_stream(LIVE_PAYMENTS.name, payments, warehouse, apply_batch, interval)
