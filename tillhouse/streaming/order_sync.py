"""Streaming sync that loads incoming envelopes into the operational tables and star schema."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import utc_now
from tillhouse.plans.checkpoints import advance_checkpoints
from tillhouse.plans.star import load_envelopes
from tillhouse.session import run_concurrently
from tillhouse.sources.envelopes import parse_envelopes, filter_valid_envelopes
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import start_stream


def start_order_sync(
    warehouse: Warehouse,
    envelopes: DataFrame,
    interval: str | None = None,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Start the order sync stream.

    Each micro-batch quarantines invalid envelopes, upserts the valid ones, updates the star schema
    and advances the sync checkpoints in a single transaction.
    """

    def apply_batch(parsed_envelopes: DataFrame) -> None:
        now = clock()
        run_concurrently(
            warehouse.spark,
            lambda: load_envelopes(warehouse, parsed_envelopes, now),
            lambda: advance_checkpoints(
                warehouse, filter_valid_envelopes(parsed_envelopes), now
            ),
        )

    return start_stream(
        "order_sync", parse_envelopes(envelopes), warehouse, apply_batch, interval
    )
