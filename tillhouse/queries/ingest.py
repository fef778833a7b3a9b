"""Queries that ingest landed responses into the operational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.flatten import get_source_fields
from tillhouse.plans.dimensions import load_restaurants
from tillhouse.plans.ingest import ingest_envelopes, merge_latest
from tillhouse.queries.inputs import (
    cast_money_to_double,
    read_envelopes,
    read_pages,
    create_seeded_warehouse,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.envelopes import select_envelope_fields, parse_valid_envelopes
from tillhouse.sources.folders import land_responses, read_responses
from tillhouse.sources.pages import parse_list_entries
from tillhouse.sources.scratch import scratch_path
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    ADDRESSES,
    CUSTOMERS,
    ENVELOPES,
    LINEAGE,
    OPERATIONAL_TABLES,
    ORDERS,
    PAYMENTS,
    PROMOTIONS,
    RESTAURANTS,
    Table,
)


def envelope_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all envelopes into the six operational tables and count each table's changes."""
    warehouse = create_seeded_warehouse(spark, data_dir, *OPERATIONAL_TABLES)
    return ingest_envelopes(warehouse, read_envelopes(spark, data_dir))


def envelope_file_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the envelopes as JSON files, read them back, and flatten each valid fetch's header."""
    landing_dir = scratch_path(spark, "envelope-files")
    land_responses(read_envelopes(spark, data_dir), landing_dir, "json")
    fields = select_envelope_fields(
        "restaurant", "promotion_id", "total", "review_message", "payments"
    )
    headers = parse_valid_envelopes(
        read_responses(spark, landing_dir, ENVELOPES, "json"), fields
    ).selectExpr(
        "fetch_id",
        "fetched_at",
        "order_id",
        "restaurant_id",
        "restaurant.name AS restaurant_name",
        "customer_id",
        "promotion_id",
        "creation_date",
        "total",
        "review_message",
        "zeroifnull(array_size(payments)) AS payment_count",
    )
    return cast_money_to_double(headers.distinct())


def order_list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per entry in each order list page."""
    return parse_list_entries(read_pages(spark, data_dir)).select(
        "page_id",
        "position",
        "restaurant_id",
        "page_index",
        "order_id",
        "creation_date",
    )


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest fetched version of each order and return the merged table."""
    return _upsert_from_envelopes(
        create_seeded_warehouse(spark, data_dir, ORDERS), data_dir, ORDERS
    )


def upsert_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert payments from the envelopes and return the merged table."""
    return _upsert_from_envelopes(
        create_seeded_warehouse(spark, data_dir, PAYMENTS), data_dir, PAYMENTS
    )


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customers from the envelopes and return the merged table."""
    return _upsert_from_envelopes(
        create_seeded_warehouse(spark, data_dir, CUSTOMERS), data_dir, CUSTOMERS
    )


def upsert_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert addresses from delivery orders and return the merged table."""
    return _upsert_from_envelopes(
        create_seeded_warehouse(spark, data_dir, ADDRESSES), data_dir, ADDRESSES
    )


def upsert_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert promotions from the envelopes and return the merged table."""
    return _upsert_from_envelopes(
        create_seeded_warehouse(spark, data_dir, PROMOTIONS), data_dir, PROMOTIONS
    )


def upsert_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert restaurants and their dimension from the envelopes, and report each row's change."""
    warehouse = create_seeded_warehouse(spark, data_dir, RESTAURANTS)
    stored_restaurants = warehouse.read(RESTAURANTS)
    with warehouse.transaction():
        merged, _ = run_concurrently(
            spark,
            lambda: _upsert_from_envelopes(warehouse, data_dir, RESTAURANTS),
            lambda: load_restaurants(warehouse, stored_restaurants),
        )
        load_restaurants(warehouse, merged)
    before = stored_restaurants.selectExpr(
        "restaurant_id", "name AS stored_name", "true AS was_stored"
    )
    return merged.join(before, "restaurant_id", "left").selectExpr(
        *merged.columns,
        """CASE
            WHEN was_stored IS NULL THEN 'inserted'
            WHEN name IS DISTINCT FROM stored_name THEN 'renamed'
            ELSE 'same_name'
        END AS action""",
    )


def _upsert_from_envelopes(
    warehouse: Warehouse, data_dir: str, table: Table
) -> DataFrame:
    envelopes = parse_valid_envelopes(
        read_envelopes(warehouse.spark, data_dir), get_source_fields(table)
    )
    merge_latest(warehouse, table, envelopes)
    return cast_money_to_double(warehouse.read(table).drop(*LINEAGE))
