"""Replay landed responses through the streaming jobs in cycles, restarting after each cycle."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.inputs import (
    LOAD_TIME,
    cast_money_to_double,
    read_envelopes,
    read_pages,
    create_seeded_warehouse,
)
from tillhouse.streaming import (
    customer_versions,
    detail_match,
    hourly_counters,
    live_metrics,
    write_once,
)
from tillhouse.streaming.order_sync import start_order_sync
from tillhouse.streaming.replay import DEFAULT_CYCLES, Backlog, replay
from tillhouse.tables import ENVELOPES, FACT_ORDERS, ORDERS, PAGES


def continuous_order_sync(
    spark: SparkSession, data_dir: str, cycles: int = DEFAULT_CYCLES
) -> DataFrame:
    """Stream envelopes into an empty warehouse and join each order to its insert-only fact row."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    start_query = partial(start_order_sync, warehouse, clock=lambda: LOAD_TIME)
    replay(start_query, _build_envelope_backlog(spark, data_dir, cycles))
    orders = warehouse.read(ORDERS).select(
        "order_id", "restaurant_id", "customer_id", "creation_date", "status", "total"
    )
    facts = warehouse.read(FACT_ORDERS).selectExpr(
        "order_id", "order_status AS fact_status", "total AS fact_total"
    )
    return cast_money_to_double(orders.join(facts, "order_id", "left"))


def stream_order_dedup(
    spark: SparkSession, data_dir: str, cycles: int = DEFAULT_CYCLES
) -> DataFrame:
    """Deduplicate streamed orders and exclude those that are already stored."""
    warehouse = create_seeded_warehouse(spark, data_dir, ORDERS)
    replay(
        partial(write_once.start_new_orders, warehouse),
        _build_envelope_backlog(spark, data_dir, cycles),
    )
    return cast_money_to_double(warehouse.read(write_once.NEW_ORDERS))


def stream_payment_facts_restart(
    spark: SparkSession, data_dir: str, cycles: int = DEFAULT_CYCLES
) -> DataFrame:
    """Append payment facts exactly once across job restarts."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    replay(
        partial(write_once.start_payment_facts, warehouse),
        _build_envelope_backlog(spark, data_dir, cycles),
    )
    return cast_money_to_double(warehouse.read(write_once.LIVE_PAYMENTS))


def stream_hourly_counters(
    spark: SparkSession, data_dir: str, cycles: int = DEFAULT_CYCLES
) -> DataFrame:
    """Count orders per restaurant and hour, using envelopes that arrived within two hours."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    backlog = _build_envelope_backlog(spark, data_dir, cycles, order="fetched_at")
    replay(partial(hourly_counters.start_hourly_counters, warehouse), backlog)
    return warehouse.read(hourly_counters.HOURLY_COUNTERS)


def stream_restaurant_days(
    spark: SparkSession, data_dir: str, cycles: int = DEFAULT_CYCLES
) -> DataFrame:
    """Maintain daily restaurant metrics from the stream, handling late and updated orders."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    start_query = partial(live_metrics.start_restaurant_days, warehouse)
    replay(start_query, _build_envelope_backlog(spark, data_dir, cycles))
    return cast_money_to_double(warehouse.read(live_metrics.LIVE_RESTAURANT_DAYS))


def stream_customer_lifetime(
    spark: SparkSession, data_dir: str, cycles: int = DEFAULT_CYCLES
) -> DataFrame:
    """Maintain customer lifetime metrics and segments from stored and streamed orders."""
    warehouse = create_seeded_warehouse(spark, data_dir, ORDERS)
    start_query = partial(live_metrics.start_customer_lifetime, warehouse)
    replay(start_query, _build_envelope_backlog(spark, data_dir, cycles))
    return cast_money_to_double(warehouse.read(live_metrics.LIVE_CUSTOMERS))


def stream_customer_versions(
    spark: SparkSession, data_dir: str, cycles: int = DEFAULT_CYCLES
) -> DataFrame:
    """Maintain the version history of customer contact details, handling late envelopes."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    start_query = partial(customer_versions.start_customer_versions, warehouse)
    replay(start_query, _build_envelope_backlog(spark, data_dir, cycles))
    return warehouse.read(customer_versions.LIVE_CUSTOMER_VERSIONS)


def stream_list_detail_match(
    spark: SparkSession, data_dir: str, cycles: int = DEFAULT_CYCLES
) -> DataFrame:
    """Report whether the detail fetch for each listed order succeeded, failed or is pending."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    page_backlog = Backlog(read_pages(spark, data_dir), PAGES, "page_id", cycles)
    start_query = partial(detail_match.start_detail_match, warehouse)
    replay(start_query, page_backlog, _build_envelope_backlog(spark, data_dir, cycles))
    return detail_match.get_match_states(warehouse)


def _build_envelope_backlog(
    spark: SparkSession, data_dir: str, cycles: int, order: str = "fetch_id"
) -> Backlog:
    return Backlog(read_envelopes(spark, data_dir), ENVELOPES, order, cycles)
