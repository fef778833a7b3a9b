"""Builders for small test inputs. All names, addresses and orders are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.functions.times import EPOCH
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import Table

NOW = datetime(2025, 7, 1)
NOON = datetime(2025, 6, 2, 12)


def make_df(
    spark: SparkSession, table_or_ddl: Table | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame with a table's schema or a DDL schema. Missing dict keys become null."""
    schema = StructType.fromDDL(
        table_or_ddl if isinstance(table_or_ddl, str) else table_or_ddl.schema
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def store(warehouse: Warehouse, table: Table, rows: Iterable[dict | tuple]) -> None:
    warehouse.upsert(table, make_df(warehouse.spark, table, rows).coalesce(1))


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    columns = columns or rows.columns
    return [
        tuple(row)
        for row in rows.select(*columns)
        .coalesce(1)
        .sortWithinPartitions(*columns)
        .collect()
    ]


def order(
    order_id: int, at: datetime | None = NOON, total: str | None = "10.00", **overrides
) -> dict:
    """Build an order row with defaults that are valid for the order fact table."""
    return {
        "order_id": order_id,
        "restaurant_id": 1,
        "customer_id": 1,
        "creation_date": at,
        "status": 4,
        "delivery_type": 1,
        "order_method": 1,
        "sub_total": Decimal("10.00"),
        "total": total and Decimal(total),
        **overrides,
    }


def checkpoint(
    restaurant_id: int, order_id: int, at: datetime, orders_synced: int | None = 0
) -> dict:
    return {
        "restaurant_id": restaurant_id,
        "last_order_id": order_id,
        "last_order_date": at,
        "last_sync_date": at,
        "total_orders_synced": orders_synced,
    }


def format_service_date(timestamp: datetime) -> str:
    return f"/Date({(timestamp - EPOCH) // timedelta(milliseconds=1)})/"


def make_payment(payment_id: int | None, order_id: int, **overrides) -> dict:
    """Build one element of an envelope's ``Payments`` array."""
    method = {"PaymentMethodID": 1, "PaymentMethodType": 2}
    amounts = {"SubTotal": 10.0, "Amount": 10.0, "Status": 1}
    return {"ID": payment_id, "OrderID": order_id, **method, **amounts, **overrides}


def make_body(
    order_id: int,
    at: datetime = NOON,
    restaurant: int = 1,
    customer: int = 1,
    **overrides,
) -> str:
    """Build a valid JSON envelope body; ``overrides`` adds or replaces fields in ``Data``."""
    data = {
        "ID": order_id,
        "CreationDate": format_service_date(at),
        "Status": 4,
        "DeliveryType": 1,
        "OrderMethod": 1,
        "SubTotal": 10.0,
        "Total": 10.0,
        "Restaurant": {"ID": restaurant, "Name": f"Restaurant {restaurant}"},
        "Customer": {"ID": customer, "FullName": f"Customer {customer}"},
        "Payments": [make_payment(order_id, order_id)],
    }
    return json.dumps({"Data": data | overrides, "ErrorCode": 0})


def make_response(
    fetch_id: int, order_id: int, body: str | None, fetched_at: datetime | None = None
) -> dict:
    """Build a raw API response row. By default, ``fetched_at`` increases with ``fetch_id``."""
    return {
        "fetch_id": fetch_id,
        "restaurant_id": 1,
        "order_id": order_id,
        "fetched_at": fetched_at or NOW + timedelta(seconds=fetch_id),
        "body": body,
    }


def make_envelope(
    fetch_id: int, order_id: int, fetched_at: datetime | None = None, **body_kwargs
) -> dict:
    return make_response(
        fetch_id, order_id, make_body(order_id, **body_kwargs), fetched_at
    )


def make_page(
    page_id: int,
    entries: Iterable[tuple] | None,
    restaurant_id: int = 1,
    index: int | None = None,
) -> dict:
    """Build a raw order list page from (id, timestamp) entries; None simulates a failed request."""
    orders = [
        {"ID": order_id, "CreationDate": ts and format_service_date(ts)}
        for order_id, ts in entries or []
    ]
    return {
        "page_id": page_id,
        "restaurant_id": restaurant_id,
        "page_index": index or page_id,
        "fetched_at": NOW,
        "body": (
            None if entries is None else json.dumps({"Data": orders, "ErrorCode": 0})
        ),
    }
