"""Streaming order counts per restaurant and hour, with state bounded by a watermark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import hours, epoch_micros, start_of_hour
from tillhouse.operators.lookup import lookup
from tillhouse.session import run_concurrently, temporary_setting
from tillhouse.sources.envelopes import parse_valid_envelopes
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import start_stream
from tillhouse.tables import COUNT, ID, STRING, TIMESTAMP, Table

MAX_LATENESS_HOURS = 2

HOURLY_COUNTERS = Table(
    "hourly_counters",
    ["restaurant_id", "hour_start"],
    {
        "restaurant_id": ID,
        "hour_start": TIMESTAMP,
        "orders": COUNT,
        "last_order_date": TIMESTAMP,
    },
)
OUT_OF_WINDOW_ENVELOPES = Table(
    "untimely_envelopes",
    ["fetch_id"],
    {
        "fetch_id": ID,
        "fetched_at": TIMESTAMP,
        "order_id": ID,
        "restaurant_id": ID,
        "creation_date": TIMESTAMP,
        "reason": STRING,
    },
)


def start_hourly_counters(
    warehouse: Warehouse,
    envelopes: DataFrame,
    interval: str | None = None,
    landing_delay_hours: int = 0,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Count each valid envelope in `HOURLY_COUNTERS` or route it to `OUT_OF_WINDOW_ENVELOPES`.

    An envelope is marked 'untimely' unless it was fetched in the two hours after order creation.
    If it arrives more than ``landing_delay_hours`` behind newer fetches, the state for its hour
    may already have been evicted, in which case it is marked 'hour_closed'.

    ``state_partitions`` cannot be changed after the first run. It defaults to one per core,
    since a few hours of orders need far fewer partitions than the batch loads' shuffles.
    """
    hour_start = start_of_hour("creation_date")
    orders = parse_valid_envelopes(envelopes, {}).withColumn("hour_start", hour_start)
    counters = _aggregate_hourly_counters(
        orders.filter(_is_on_time()), landing_delay_hours
    )

    def apply_batch(batch: DataFrame) -> None:
        counter_updates = batch.filter("fetch_id IS NULL")
        open_hours = counter_updates.selectExpr(*HOURLY_COUNTERS.key, "true AS is_open")
        reason = F.when(~_is_on_time(), "untimely").when(
            F.isnull("is_open"), "hour_closed"
        )
        rejected_envelopes = (
            lookup(
                batch.dropna(subset="fetch_id"),
                open_hours,
                HOURLY_COUNTERS.key,
                "fetch_id",
            )
            .withColumn("reason", reason)
            .dropna(subset="reason")
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.rewrite(
                HOURLY_COUNTERS, open_hours.drop("is_open"), counter_updates
            ),
            lambda: warehouse.insert_absent(
                OUT_OF_WINDOW_ENVELOPES, rejected_envelopes.distinct()
            ),
        )

    # Union the counter updates with the envelopes so each batch can detect uncounted envelopes.
    combined_stream = counters.drop("event_hour").unionByName(
        orders, allowMissingColumns=True
    )
    num_partitions = state_partitions or warehouse.spark.sparkContext.defaultParallelism
    with temporary_setting(
        warehouse.spark, "spark.sql.shuffle.partitions", num_partitions
    ):
        return start_stream(
            HOURLY_COUNTERS.name,
            combined_stream,
            warehouse,
            apply_batch,
            interval,
            "update",
        )


def _is_on_time() -> Column:
    return (F.col("fetched_at") - F.col("creation_date")).between(
        hours(0), hours(MAX_LATENESS_HOURS)
    )


def _aggregate_hourly_counters(
    on_time_orders: DataFrame, landing_delay_hours: int
) -> DataFrame:
    """Compute the distinct order count and latest order time per restaurant and open hour.

    Streaming has no exact distinct count, and deduplicating by order ID would drop timestamp
    corrections. Each envelope therefore emits its order ID and time as separately deduplicated
    rows. A third row with the batch timestamp makes every batch emit all open hours it affects.
    """
    group_columns = ["restaurant_id", "hour_start", "event_hour"]
    # Watermarks need a timezone-aware timestamp. The extra hour of delay keeps the oldest open
    # hour ahead of the watermark.
    event_hour = F.timestamp_micros(epoch_micros("hour_start"))
    observations_expr = """stack(
        3, order_id, NULL, NULL, NULL, creation_date, NULL, NULL, NULL, current_timestamp()
    ) AS (seen_id, seen_time, seen_in_batch)"""
    return (
        on_time_orders.withColumn("event_hour", event_hour)
        .selectExpr(*group_columns, observations_expr)
        .withWatermark(
            "event_hour", f"{MAX_LATENESS_HOURS + landing_delay_hours + 1} hours"
        )
        .dropDuplicates()
        .groupBy(group_columns)
        .agg(
            F.count("seen_id").alias("orders"),
            F.max("seen_time").alias("last_order_date"),
        )
    )
