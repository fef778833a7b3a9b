"""Queries that load fact tables, individually or as part of the full star schema."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import starmap
from warnings import warn

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.orders import filter_sales
from tillhouse.marts import star_reports
from tillhouse.operators.lookup import HotKeySample, lookup
from tillhouse.operators.restaurant_metrics import RESTAURANT_DAY_KEY
from tillhouse.plans import dimensions, metrics, star
from tillhouse.plans.facts import load_order_facts, load_payment_facts
from tillhouse.queries.inputs import (
    LOAD_TIME,
    cast_money_to_double,
    read_envelopes,
    create_seeded_warehouse,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.envelopes import parse_envelopes, filter_valid_envelopes
from tillhouse.sources.keys import KeySet
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_DATETIME,
    DIM_PAYMENT_METHOD,
    DIM_PROMOTION,
    DIM_RESTAURANT,
    FACT_CUSTOMER_METRICS,
    FACT_ORDERS,
    FACT_PAYMENTS,
    FACT_RESTAURANT_METRICS,
    OPERATIONAL_TABLES,
    ORDERS,
    PAYMENTS,
    PROMOTIONS,
    RATING_TOTALS,
    REJECTED_ORDERS,
    REJECTED_PAYMENTS,
    RESTAURANTS,
    Table,
)

_STAR_INPUTS = (RESTAURANTS, CUSTOMERS, PROMOTIONS, ORDERS, PAYMENTS)
# Natural key column of each dimension.
_DIMENSION_NATURAL_KEYS = {
    DIM_DATETIME: "hour_start",
    DIM_RESTAURANT: "restaurant_id",
    DIM_CUSTOMER: "customer_id",
    DIM_PROMOTION: "promotion_id",
    DIM_PAYMENT_METHOD: "payment_method_id",
}


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five dimensions and four facts from the operational tables; return control totals."""
    return cast_money_to_double(star.control_totals(_build_star(spark, data_dir)))


def star_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and check its keys for uniqueness, nulls and referential integrity."""
    return star.check_star_integrity(_build_star(spark, data_dir))


def star_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales and payments by restaurant and customer segment from the star schema.

    Emits a warning for each total that does not reconcile with the control totals.
    """
    warehouse = _get_or_build_star(spark, data_dir)
    report = materialize(star_reports.monthly_sales(warehouse.read))
    reconciliation = star_reports.reconcile_sales(
        report, star.control_totals(warehouse)
    )
    for row in reconciliation.filter("reported <> control").collect():
        warn(
            f"{row.measure}: {row.reported} reported, {row.control} in the star",
            stacklevel=2,
        )
    return cast_money_to_double(report)


def star_reorder_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers who reorder after their nth order, with time to reorder and spend to date."""
    return star_reports.reorder_curve(_get_or_build_star(spark, data_dir).read)


def star_rejects_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the envelopes and report whether each previously rejected order or payment loaded."""
    warehouse, batch = _prepare_incremental_load(spark, data_dir)
    retry_inputs = [
        ("order", warehouse.read(REJECTED_ORDERS), FACT_ORDERS),
        ("payment", warehouse.read(REJECTED_PAYMENTS), FACT_PAYMENTS),
    ]
    star.load_envelopes(warehouse, batch, LOAD_TIME)

    def get_retry_results(
        record_type: str, rejected: DataFrame, fact_table: Table
    ) -> DataFrame:
        (key,) = fact_table.key
        loaded = warehouse.read(fact_table).selectExpr(
            key, f"{star.CONTROL_TOTAL_COLUMNS[fact_table]} AS amount"
        )
        return rejected.join(
            loaded.join(rejected, key, "semi"), key, "left"
        ).selectExpr(
            f"'{record_type}' AS kind",
            f"{key} AS record_id",
            "reason",
            "amount IS NOT NULL AS loaded",
            "amount",
        )

    return cast_money_to_double(
        reduce(DataFrame.union, starmap(get_retry_results, retry_inputs))
    )


def star_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge envelopes into an existing star schema and return restaurant-days with new orders."""
    warehouse, batch = _prepare_incremental_load(spark, data_dir)
    order_ids = KeySet(filter_valid_envelopes(batch).select("order_id"))
    existing_orders = warehouse.read(ORDERS, order_ids)
    star.load_envelopes(warehouse, batch, LOAD_TIME)
    new_sales = filter_sales(
        warehouse.read(ORDERS, order_ids).join(existing_orders, "order_id", "anti")
    )
    new_order_counts = new_sales.groupBy(RESTAURANT_DAY_KEY).agg(
        F.count("*").alias("new_orders")
    )
    daily_metrics = new_order_counts.join(
        warehouse.read(FACT_RESTAURANT_METRICS), RESTAURANT_DAY_KEY
    ).select(
        *new_order_counts.columns,
        "total_orders",
        "total_revenue",
        "daily_reviews_count",
        "cumulative_avg_rating",
    )
    return cast_money_to_double(daily_metrics)


def fact_orders_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order fact table and return it with the natural keys of its dimensions."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, RESTAURANTS, CUSTOMERS, PROMOTIONS, ORDERS
    )
    with scratch_scope(spark), warehouse.transaction():
        dimensions.load_dimensions(warehouse, LOAD_TIME)
        load_order_facts(warehouse)
    order_facts = _with_natural_keys(warehouse, FACT_ORDERS).select(
        "order_id",
        "order_key",
        "hour_start",
        "customer_id",
        "restaurant_id",
        "promotion_id",
        "is_promotion_applied",
        "order_status",
        "delivery_type",
        "order_method",
        "sub_total",
        "delivery_fee",
        "service_charge",
        "total_discount",
        "total",
        "used_points",
        "review_rating",
        "review_message",
    )
    return cast_money_to_double(order_facts)


def fact_payments_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payment fact table and return it with the natural keys of its dimensions."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, RESTAURANTS, CUSTOMERS, ORDERS, PAYMENTS
    )
    with scratch_scope(spark), warehouse.transaction():
        dimensions.load_dimensions(warehouse, LOAD_TIME)
        load_order_facts(warehouse)
        load_payment_facts(warehouse)
    payment_facts = _with_natural_keys(warehouse, FACT_PAYMENTS).select(
        "payment_id",
        "payment_key",
        "order_id",
        "restaurant_id",
        "hour_start",
        "payment_method_id",
        "sub_total",
        "extra_charge",
        "discount",
        "tax",
        "tip",
        "total_amount",
        "payment_status",
    )
    return cast_money_to_double(payment_facts)


def fact_customer_metrics_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer's daily totals and cumulative metrics for each order."""
    warehouse = create_seeded_warehouse(spark, data_dir, ORDERS)
    return _build_metric_fact(
        warehouse, FACT_CUSTOMER_METRICS, metrics.load_customer_metrics
    )


def fact_restaurant_metrics_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load volume, time bands, delivery, payment mix, peak hour and ratings per restaurant-day."""
    warehouse = create_seeded_warehouse(spark, data_dir, ORDERS, PAYMENTS)
    return _build_metric_fact(
        warehouse, FACT_RESTAURANT_METRICS, metrics.load_restaurant_metrics
    )


def _build_star(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_seeded_warehouse(spark, data_dir, *_STAR_INPUTS)
    star.load_star_schema(warehouse, LOAD_TIME, sort_adopted=False)
    return warehouse


def _get_or_build_star(spark: SparkSession, data_dir: str) -> Warehouse:
    """Reuse the star schema in ``data_dir`` if present; otherwise build it from the inputs."""
    warehouse = create_seeded_warehouse(spark, data_dir, *_STAR_INPUTS)
    star.ensure_star_schema(warehouse, LOAD_TIME)
    return warehouse


def _prepare_incremental_load(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, DataFrame]:
    """Return a warehouse with the star schema loaded, and the parsed envelopes to merge into it."""
    warehouse = create_seeded_warehouse(spark, data_dir, *OPERATIONAL_TABLES)
    batch, _ = run_concurrently(
        spark,
        lambda: materialize(
            parse_envelopes(read_envelopes(spark, data_dir)), packed=True
        ),
        lambda: star.ensure_star_schema(warehouse, LOAD_TIME),
    )
    return warehouse, batch


def _build_metric_fact(
    warehouse: Warehouse, table: Table, load_metrics: Callable[[Warehouse], None]
) -> DataFrame:
    with warehouse.transaction():
        run_concurrently(
            warehouse.spark,
            lambda: load_metrics(warehouse),
            lambda: dimensions.load_calendar(
                warehouse, warehouse.read(ORDERS), LOAD_TIME
            ),
        )
    return cast_money_to_double(
        warehouse.read(table).drop(*star.SURROGATE_KEYS.values(), *RATING_TOTALS)
    )


def _with_natural_keys(warehouse: Warehouse, fact_table: Table) -> DataFrame:
    enriched_df = fact_df = warehouse.read(fact_table)
    hot_key_sample = HotKeySample(
        fact_df,
        *[key for key in star.SURROGATE_KEYS.values() if key in fact_table.columns],
    )
    for dimension, natural_key in _DIMENSION_NATURAL_KEYS.items():
        surrogate_key = star.SURROGATE_KEYS[dimension]
        if surrogate_key in fact_df.columns:
            dimension_df = warehouse.read(dimension).select(surrogate_key, natural_key)
            enriched_df = lookup(
                enriched_df,
                dimension_df,
                surrogate_key,
                fact_table.key,
                like=hot_key_sample,
            )
    return enriched_df
