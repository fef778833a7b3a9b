"""Queries that build and merge individual dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.calendar import HOURLY_GRAIN_MINUTES
from tillhouse.operators.customer_dimension import assign_keys
from tillhouse.operators.customer_history import (
    build_version_history,
    join_versions_as_of,
)
from tillhouse.operators.flatten import extract_all_versions, get_source_fields
from tillhouse.operators.merge import first_per_key
from tillhouse.plans import dimensions
from tillhouse.queries.inputs import (
    LOAD_TIME,
    cast_money_to_double,
    create_empty_warehouse,
    read_envelopes,
    read_table,
    create_seeded_warehouse,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.envelopes import FETCH_ORDER, parse_valid_envelopes
from tillhouse.sources.folders import table_path
from tillhouse.sources.scratch import materialize
from tillhouse.tables import (
    CUSTOMER_VERSIONS,
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_DATETIME,
    DIM_PAYMENT_METHOD,
    DIM_PROMOTION,
    ORDERS,
    PAYMENTS,
    PROMOTIONS,
    Table,
)


def dim_datetime_build(
    spark: SparkSession, data_dir: str, grain_minutes: int = HOURLY_GRAIN_MINUTES
) -> DataFrame:
    """Build a calendar dimension covering the stored orders and the coming year."""
    warehouse = create_empty_warehouse(spark)
    dimensions.load_calendar(
        warehouse, read_table(spark, data_dir, ORDERS), LOAD_TIME, grain_minutes
    )
    return warehouse.read(DIM_DATETIME)


def dim_datetime_quarter_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar dimension at a 15-minute grain."""
    return dim_datetime_build(spark, data_dir, grain_minutes=15)


def dim_customer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with lifetime metrics, age groups, tenure and segments."""
    warehouse = create_seeded_warehouse(spark, data_dir, CUSTOMERS, ORDERS)
    dimensions.load_customers(warehouse, LOAD_TIME)
    dimension = warehouse.read(DIM_CUSTOMER).select(
        "customer_id",
        "customer_key",
        "restaurant_id",
        "full_name",
        "age_group",
        "lifetime_order_count",
        "lifetime_order_value",
        "average_order_value",
        "first_order_date",
        "last_order_date",
        "customer_tenure_days",
        "customer_segment",
    )
    return cast_money_to_double(dimension)


def dim_customer_scd1_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the customer dimension as SCD Type 1: overwrite current rows, insert new customers."""
    warehouse = create_seeded_warehouse(spark, data_dir, CUSTOMERS, ORDERS)
    if not warehouse.has(DIM_CUSTOMER):
        warehouse.adopt(DIM_CUSTOMER, table_path(data_dir, CUSTOMER_VERSIONS))
    before = warehouse.read(DIM_CUSTOMER)
    dimensions.load_customers(warehouse, LOAD_TIME)
    after = warehouse.read(DIM_CUSTOMER)
    return cast_money_to_double(
        _format_merged_versions(
            before, after, "lifetime_order_count", "lifetime_order_value"
        )
    )


def dim_customer_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge customer versions as SCD Type 2: expire outdated versions, insert new ones."""
    warehouse = create_seeded_warehouse(spark, data_dir, CUSTOMERS, CUSTOMER_VERSIONS)
    before = warehouse.read(CUSTOMER_VERSIONS)
    dimensions.record_customer_versions(warehouse, LOAD_TIME)
    return _format_merged_versions(before, warehouse.read(CUSTOMER_VERSIONS))


def customer_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each customer's version history from every envelope in which they appear."""
    return build_version_history(
        _read_landed_versions(spark, data_dir, CUSTOMERS)
    ).drop("fetch_id")


def orders_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its customer's email address and consent as of the order time."""
    orders, versions = (
        read_table(spark, data_dir, table) for table in (ORDERS, CUSTOMER_VERSIONS)
    )
    return join_versions_as_of(orders, versions, "email", "is_email_marketing_allowed")


def surrogate_key_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's surrogate key; new customers continue the sequence without gaps."""
    return assign_keys(
        read_table(spark, data_dir, CUSTOMERS),
        read_table(spark, data_dir, CUSTOMER_VERSIONS),
    )


def dim_promotion_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load stored promotions into the dimension, then the first fetched version of each new one."""
    warehouse = create_seeded_warehouse(spark, data_dir, PROMOTIONS)
    versions = _read_landed_versions(spark, data_dir, PROMOTIONS)
    stored_promotions = warehouse.read(PROMOTIONS)
    with warehouse.transaction():
        _, first_versions = run_concurrently(
            spark,
            lambda: dimensions.load_promotions(warehouse, stored_promotions),
            lambda: materialize(first_per_key(versions, PROMOTIONS.key, FETCH_ORDER)),
        )
        dimensions.load_promotions(warehouse, first_versions)
    stored_ids = stored_promotions.selectExpr("promotion_id", "false AS is_new")
    dimension = warehouse.read(DIM_PROMOTION).join(stored_ids, "promotion_id", "left")
    return cast_money_to_double(
        dimension.fillna({"is_new": True}).drop("restaurant_key")
    )


def dim_payment_method_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payment method dimension from the first payment per restaurant and method."""
    warehouse = create_seeded_warehouse(spark, data_dir, PAYMENTS, ORDERS)
    dimensions.load_payment_methods(
        warehouse, warehouse.read(PAYMENTS), warehouse.read(ORDERS)
    )
    return warehouse.read(DIM_PAYMENT_METHOD)


def _read_landed_versions(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    return extract_all_versions(
        parse_valid_envelopes(
            read_envelopes(spark, data_dir), get_source_fields(table)
        ),
        table,
    )


def _format_merged_versions(
    before: DataFrame, after: DataFrame, *metric_columns: str
) -> DataFrame:
    """Return the merged versions with a ``stored_key`` that is null for newly inserted rows."""
    key = F.col("customer_key")
    stored_key = F.when(key <= before.agg(F.max(key)).scalar(), key).alias("stored_key")
    version_columns = [
        name for name in CUSTOMER_VERSIONS.columns if name != "customer_id"
    ]
    return after.select("customer_id", stored_key, *version_columns, *metric_columns)
