"""Track whether the details of each listed order have been received.

List entries and details can arrive in either order with any delay, and unmatched orders must be
visible. A stream-stream join supports neither without unbounded state. Instead, both streams are
aggregated to the earliest timestamp per order and event type, and merged into a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.envelopes import parse_envelopes
from tillhouse.sources.keys import KeySet
from tillhouse.sources.pages import explode_entries, parse_pages
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import start_stream
from tillhouse.tables import ID, TIMESTAMP, Table

_EVENT_TIME_COLUMNS = {
    "first_listed_at": TIMESTAMP,
    "first_requested_at": TIMESTAMP,
    "detail_at": TIMESTAMP,
}

ORDER_OBSERVATIONS = Table(
    "order_sightings",
    ["restaurant_id", "order_id"],
    {"restaurant_id": ID, "order_id": ID, **_EVENT_TIME_COLUMNS},
)


def start_detail_match(
    warehouse: Warehouse,
    pages: DataFrame,
    envelopes: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Track when each order was first listed, requested and received in `ORDER_OBSERVATIONS`."""
    key_columns = ORDER_OBSERVATIONS.key
    list_events = (
        explode_entries(parse_pages(pages))
        .filter("order_id IS NOT NULL")
        .selectExpr(*key_columns, "fetched_at AS first_listed_at")
    )
    request_events = parse_envelopes(envelopes, {}).selectExpr(
        "requested_by AS restaurant_id",
        "requested_order_id AS order_id",
        "fetched_at AS first_requested_at",
        "if(reason IS NULL, fetched_at, NULL) AS detail_at",
    )

    def apply_batch(batch: DataFrame) -> None:
        affected_keys = KeySet(batch.select(key_columns)).only(*key_columns)
        observations = batch.unionByName(
            warehouse.read(ORDER_OBSERVATIONS, affected_keys)
        )
        min_timestamps = [F.min(column).alias(column) for column in _EVENT_TIME_COLUMNS]
        warehouse.rewrite(
            ORDER_OBSERVATIONS,
            affected_keys,
            observations.groupBy(key_columns).agg(*min_timestamps),
        )

    events = list_events.unionByName(request_events, allowMissingColumns=True)
    return start_stream(
        ORDER_OBSERVATIONS.name, events, warehouse, apply_batch, interval
    )


def get_match_states(warehouse: Warehouse) -> DataFrame:
    """Classify each listed order as 'matched', 'failed' (all requests failed) or 'waiting'."""
    return (
        warehouse.read(ORDER_OBSERVATIONS)
        .filter("first_listed_at IS NOT NULL")
        .selectExpr(
            *ORDER_OBSERVATIONS.key,
            "first_listed_at",
            "detail_at",
            """CASE
                WHEN detail_at IS NOT NULL THEN 'matched'
                WHEN first_requested_at IS NOT NULL THEN 'failed'
                ELSE 'waiting'
            END AS state""",
        )
    )
