"""Streaming restaurant and customer metrics over new, late-arriving and updated orders.

An updated order must be removed from the day or customer it previously counted toward, so each
job keeps the latest version of every order in its own state table. Each micro-batch recomputes
the groups it affects.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.customers import customer_segment
from tillhouse.functions.orders import filter_sales
from tillhouse.functions.times import truncate_to_day
from tillhouse.operators.customer_dimension import lifetime_metrics
from tillhouse.operators.merge import last_per_key
from tillhouse.operators.restaurant_metrics import (
    DAY_METRIC_INPUTS,
    compute_daily_metrics,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.envelopes import (
    FETCH_ORDER,
    ORDER_FIELDS,
    select_envelope_fields,
    parse_valid_envelopes,
)
from tillhouse.sources.keys import KeySet
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import start_stream
from tillhouse.tables import (
    COUNT,
    DATE,
    ID,
    INT,
    MONEY_SUM,
    ORDERS,
    DOUBLE,
    STRING,
    TIMESTAMP,
    Table,
)

LIVE_RESTAURANT_DAYS = Table(
    "live_restaurant_days",
    ["restaurant_id", "day"],
    {
        "restaurant_id": ID,
        "day": DATE,
        "total_orders": COUNT,
        "total_revenue": MONEY_SUM,
        "delivery_orders": COUNT,
        "pickup_orders": COUNT,
        "daily_avg_rating": DOUBLE,
        "peak_hour": INT,
    },
)
LIVE_CUSTOMERS = Table(
    "live_customer_lifetime",
    ["customer_id"],
    {
        "customer_id": ID,
        "lifetime_order_count": COUNT,
        "lifetime_order_value": MONEY_SUM,
        "last_order_date": TIMESTAMP,
        "customer_segment": STRING,
    },
)


def _define_order_state_table(metrics_table: Table, *columns: str) -> Table:
    column_types = {**ORDERS.columns, "day": DATE}
    state_columns = {name: column_types[name] for name in (*columns, *FETCH_ORDER)}
    return Table(
        f"{metrics_table.name}_orders",
        ORDERS.key,
        state_columns,
        lookups=tuple(metrics_table.key),
    )


_RESTAURANT_DAY_ORDER_STATE = _define_order_state_table(
    LIVE_RESTAURANT_DAYS, *DAY_METRIC_INPUTS
)
_CUSTOMER_ORDER_STATE = _define_order_state_table(
    LIVE_CUSTOMERS, "order_id", "customer_id", "creation_date", "total"
)


def start_restaurant_days(
    warehouse: Warehouse, envelopes: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start the stream that updates `LIVE_RESTAURANT_DAYS`, with no cutoff for late orders."""
    return _start_metrics_stream(
        warehouse,
        envelopes,
        interval,
        _RESTAURANT_DAY_ORDER_STATE,
        LIVE_RESTAURANT_DAYS,
        _aggregate_restaurant_days,
    )


def start_customer_lifetime(
    warehouse: Warehouse, envelopes: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start the stream that updates the lifetime metrics and segments in `LIVE_CUSTOMERS`."""
    return _start_metrics_stream(
        warehouse,
        envelopes,
        interval,
        _CUSTOMER_ORDER_STATE,
        LIVE_CUSTOMERS,
        _aggregate_customer_lifetime,
    )


def _aggregate_restaurant_days(orders: DataFrame) -> DataFrame:
    return compute_daily_metrics(filter_sales(orders))


def _aggregate_customer_lifetime(orders: DataFrame) -> DataFrame:
    segment = customer_segment("lifetime_order_count", "lifetime_order_value")
    return lifetime_metrics(orders).withColumn("customer_segment", segment)


def _start_metrics_stream(
    warehouse: Warehouse,
    envelopes: DataFrame,
    interval: str | None,
    state: Table,
    metrics_table: Table,
    aggregate: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Start a metrics stream, backfilling from the warehouse's existing orders on the first run."""

    def conform_to_state_schema(orders: DataFrame) -> DataFrame:
        return state.conform(orders.withColumn("day", truncate_to_day("creation_date")))

    with warehouse.transaction():
        if not warehouse.has(state) and warehouse.holds_data(ORDERS):
            existing_orders = conform_to_state_schema(warehouse.read(ORDERS))
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.replace(state, existing_orders),
                lambda: warehouse.replace(metrics_table, aggregate(existing_orders)),
            )
    fields = select_envelope_fields(
        *[name for name in state.columns if name in ORDER_FIELDS]
    )
    orders = conform_to_state_schema(parse_valid_envelopes(envelopes, fields))
    apply_batch = partial(_apply_batch, warehouse, state, metrics_table, aggregate)
    return start_stream(metrics_table.name, orders, warehouse, apply_batch, interval)


def _apply_batch(
    warehouse: Warehouse,
    state: Table,
    metrics_table: Table,
    aggregate: Callable[[DataFrame], DataFrame],
    batch: DataFrame,
) -> None:
    order_ids = KeySet(batch.select(state.key)).only(*state.key)
    order_versions = batch.union(warehouse.read(state, order_ids))
    affected_keys, _ = run_concurrently(
        warehouse.spark,
        lambda: KeySet(
            materialize(order_versions.select(metrics_table.key).distinct())
        ),
        lambda: warehouse.rewrite(
            state, order_ids, last_per_key(order_versions, state.key, FETCH_ORDER)
        ),
    )
    warehouse.rewrite(
        metrics_table, affected_keys, aggregate(warehouse.read(state, affected_keys))
    )
