"""Flatten valid envelopes into rows of the six operational tables."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.codes import DELIVERY
from tillhouse.operators.merge import last_per_key
from tillhouse.sources.envelopes import (
    FETCH_ORDER,
    ORDER_FIELDS,
    select_envelope_fields,
)
from tillhouse.sources.json_fields import Fields
from tillhouse.tables import (
    ADDRESSES,
    CUSTOMERS,
    ORDERS,
    PAYMENTS,
    PROMOTIONS,
    RESTAURANTS,
    Table,
)


def restaurant_versions(envelopes: DataFrame) -> DataFrame:
    return envelopes.select("restaurant_id", "restaurant.*", *FETCH_ORDER)


def customer_versions(envelopes: DataFrame) -> DataFrame:
    return envelopes.select("customer_id", "restaurant_id", "customer.*", *FETCH_ORDER)


def promotion_versions(envelopes: DataFrame) -> DataFrame:
    with_promotion = envelopes.filter("promotion_id IS NOT NULL")
    return with_promotion.select(
        "promotion_id", "restaurant_id", "promotion.*", *FETCH_ORDER
    )


def address_versions(envelopes: DataFrame) -> DataFrame:
    """Extract addresses from delivery orders only; addresses on other orders are not trusted."""
    deliveries = envelopes.filter(
        f"order_method = {DELIVERY} AND address_id IS NOT NULL"
    )
    return deliveries.select("address_id", "restaurant_id", "address.*", *FETCH_ORDER)


def order_versions(envelopes: DataFrame) -> DataFrame:
    address_id = F.expr(f"if(order_method = {DELIVERY}, address_id, NULL)")
    return envelopes.withColumn("address_id", address_id).selectExpr(*ORDERS.columns)


def payment_versions(envelopes: DataFrame) -> DataFrame:
    """Explode payments, keeping ``position`` as a tiebreaker for duplicates within an envelope."""
    exploded = envelopes.selectExpr(
        "restaurant_id",
        *FETCH_ORDER,
        "posexplode_outer(payments) AS (position, payment)",
    )
    payments = exploded.select("restaurant_id", "payment.*", *FETCH_ORDER, "position")
    return payments.filter("payment_id IS NOT NULL")


class _ExtractSpec(NamedTuple):
    needs: tuple[str, ...]
    versions: Callable[[DataFrame], DataFrame]
    order: tuple[str, ...] = tuple(FETCH_ORDER)


_EXTRACT_SPECS = {
    RESTAURANTS: _ExtractSpec(("restaurant",), restaurant_versions),
    CUSTOMERS: _ExtractSpec(("customer",), customer_versions),
    PROMOTIONS: _ExtractSpec(("promotion_id", "promotion"), promotion_versions),
    ADDRESSES: _ExtractSpec(
        ("address_id", "order_method", "address"), address_versions
    ),
    ORDERS: _ExtractSpec(tuple(ORDER_FIELDS), order_versions),
    PAYMENTS: _ExtractSpec(("payments",), payment_versions, (*FETCH_ORDER, "position")),
}


def get_source_fields(table: Table) -> Fields:
    """Return the envelope fields that populate an operational table."""
    return select_envelope_fields(*_EXTRACT_SPECS[table].needs)


def extract_all_versions(envelopes: DataFrame, table: Table) -> DataFrame:
    """Extract all of the table's rows from the envelopes, including superseded versions."""
    return _EXTRACT_SPECS[table].versions(envelopes)


def extract_latest_rows(envelopes: DataFrame, table: Table) -> DataFrame:
    """Extract the table's rows, deduplicated by key to keep the most recently fetched version."""
    latest = last_per_key(
        extract_all_versions(envelopes, table), table.key, _EXTRACT_SPECS[table].order
    )
    return table.conform(latest)
