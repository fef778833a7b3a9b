"""Data quality checks on landed responses and stored tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts import access
from tillhouse.operators import audits, envelope_checks
from tillhouse.operators.facts import validate_orders
from tillhouse.plans.ingest import quarantine
from tillhouse.queries.inputs import (
    cast_money_to_double,
    read_envelopes,
    read_table,
    create_seeded_warehouse,
)
from tillhouse.sources.envelopes import parse_envelopes
from tillhouse.tables import (
    ACCOUNTS,
    CUSTOMERS,
    LOGINS,
    ORDERS,
    PAYMENTS,
    REJECTED_ENVELOPES,
    REJECTED_ORDERS,
    RESTAURANTS,
)


def api_date_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each envelope date string strictly and leniently, using the same output format."""
    return envelope_checks.parse_date_fields(read_envelopes(spark, data_dir))


def envelope_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine envelopes that cannot be loaded and return them with their rejection reasons."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    quarantine(warehouse, parse_envelopes(read_envelopes(spark, data_dir), {}))
    return warehouse.read(REJECTED_ENVELOPES).drop("body")


def envelope_field_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, non-numeric or out-of-range fields in valid envelopes."""
    return envelope_checks.find_field_violations(read_envelopes(spark, data_dir))


def envelope_length_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings in valid envelopes that exceed their column's maximum length."""
    return envelope_checks.find_length_violations(read_envelopes(spark, data_dir))


def envelope_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile which fields the API returns and how often, to detect schema drift."""
    return envelope_checks.profile_fields(read_envelopes(spark, data_dir))


def star_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the orders rejected from the order fact table, with their reasons."""
    read = partial(read_table, spark, data_dir)
    validated_orders = validate_orders(
        read(ORDERS),
        read(RESTAURANTS).select("restaurant_id"),
        read(CUSTOMERS).select("customer_id"),
    )
    rejected_orders = validated_orders.filter("reason IS NOT NULL")
    return (
        create_seeded_warehouse(spark, data_dir)
        .upsert(REJECTED_ORDERS, rejected_orders)
        .drop("customer_id")
    )


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of each foreign key and uniqueness constraint on the stored tables."""
    return audits.check_operational_integrity(partial(read_table, spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paid orders whose successful payments do not sum to the order total."""
    read = partial(read_table, spark, data_dir)
    return cast_money_to_double(
        audits.find_unbalanced_orders(read(ORDERS), read(PAYMENTS))
    )


def stale_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored orders that changed at the source, leaving their insert-only facts stale."""
    orders = read_table(spark, data_dir, ORDERS)
    return cast_money_to_double(
        audits.find_changed_orders(read_envelopes(spark, data_dir), orders)
    )


def fetch_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed and late detail requests, and orders still missing, per restaurant and day."""
    return audits.fetch_health(read_envelopes(spark, data_dir))


def service_login_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's logins and failures, and the company and restaurant it can access."""
    read = partial(read_table, spark, data_dir)
    return access.account_health(read(ACCOUNTS), read(LOGINS))


def restaurant_access_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the polling account for each restaurant, and the restaurants no account can access."""
    restaurants = read_table(spark, data_dir, RESTAURANTS)
    return access.restaurant_access(restaurants, service_login_report(spark, data_dir))
