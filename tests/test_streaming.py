"""Test streaming restarts, duplicate deliveries, late-arriving updates and graceful shutdown."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    NOON,
    NOW,
    make_envelope,
    make_response,
    make_df,
    order,
    make_page,
    make_payment,
    store,
    values,
)
from tests.comparison import assert_matches_sql
from tillhouse.queries import streams
from tillhouse.queries.statements import load_sql
from tillhouse.sources.folders import land_responses, stream_responses
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import (
    customer_versions,
    detail_match,
    hourly_counters,
    live_metrics,
    write_once,
)
from tillhouse.streaming.runner import run_until, start_stream
from tillhouse.tables import ENVELOPES, ORDERS, PAGES, Table

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


class LandingZone:
    """A landing directory that tests use as a streaming source of responses."""

    def __init__(self, spark, directory: Path, table: Table):
        directory.mkdir()
        self.spark = spark
        self.path = str(directory)
        self.table = table

    def with_rows(self, *rows: dict):
        """Write the rows and return a streaming DataFrame over the whole directory."""
        land_responses(make_df(self.spark, self.table, rows).coalesce(1), self.path)
        return stream_responses(self.spark, self.path, self.table)


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path / "envelopes", ENVELOPES)


def process_available(query) -> None:
    run_until(Event(), query)


def test_replaying_committed_batch_does_not_create_duplicates(
    warehouse, landing, monkeypatch
):
    original_commit = Warehouse._commit

    def commit_then_crash(*args) -> None:
        original_commit(*args)
        raise InterruptedError("made-up crash before Spark saves its progress")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "_commit", commit_then_crash)
        process_available(
            write_once.start_payment_facts(
                warehouse, landing.with_rows(make_envelope(1, 1))
            )
        )

    restarted = Warehouse(warehouse.spark, warehouse.root)
    assert restarted.read(write_once.LIVE_PAYMENTS).count() == 1
    updated_envelope = make_envelope(
        2, 1, Payments=[make_payment(1, 1, Amount=99), make_payment(2, 1)]
    )
    process_available(
        write_once.start_payment_facts(restarted, landing.with_rows(updated_envelope))
    )
    facts = restarted.read(write_once.LIVE_PAYMENTS)
    assert values(facts, "payment_id", "fetch_id", "total_amount") == [
        (1, 1, 10),
        (2, 2, 10),
    ]


def test_order_date_change_moves_revenue_and_rewrites_only_affected_days(
    spark, tmp_path, landing
):
    table = live_metrics.LIVE_RESTAURANT_DAYS
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), file_rows=1)
    batches = [
        [make_envelope(1, 1, at=NOON), make_envelope(2, 2, at=NOON + 5 * DAY)],
        [
            make_envelope(3, 1, at=NOON + DAY, Total=25),
            make_envelope(4, 1, NOW - DAY, at=NOON + DAY, Total=1),
        ],
    ]
    for batch in batches:
        process_available(
            live_metrics.start_restaurant_days(warehouse, landing.with_rows(*batch))
        )
    old_day, new_day, unaffected_day = (
        (NOON + days * DAY).date() for days in (0, 1, 5)
    )
    assert values(warehouse.read(table), "day", "total_revenue") == [
        (new_day, 25),
        (unaffected_day, 10),
    ]
    replaced_files = [
        path for path in warehouse.unused_files() if f"/{table.name}/" in path
    ]
    assert values(spark.read.parquet(*replaced_files), "day") == [(old_day,)]


def test_customer_has_no_row_after_only_order_is_reassigned(warehouse, landing):
    store(
        warehouse,
        ORDERS,
        [order(1, customer_id=1), order(2, None, None, customer_id=2)],
    )
    process_available(
        live_metrics.start_customer_lifetime(
            warehouse, landing.with_rows(make_envelope(1, 1, customer=2))
        )
    )
    assert values(warehouse.read(live_metrics.LIVE_CUSTOMERS)) == [
        (2, 2, 10, NOON, "New")
    ]


def test_hourly_counters_use_latest_on_time_envelope_and_evict_closed_windows(
    spark, warehouse, landing
):
    end_of_hour = NOON + 59 * MINUTE
    batches = [
        [
            make_envelope(1, 1, NOON, at=NOON),
            make_envelope(2, 2, NOON, at=NOON + MINUTE),
            make_envelope(3, 3, end_of_hour + 2 * HOUR, at=end_of_hour + 2 * HOUR),
        ],
        [
            make_envelope(4, 1, end_of_hour + 2 * HOUR, at=end_of_hour),
            make_envelope(5, 4, end_of_hour + 2 * HOUR, at=end_of_hour),
            make_envelope(6, 5, end_of_hour + 2 * HOUR, at=end_of_hour - MINUTE),
            make_envelope(7, 6, NOON + DAY, at=NOON + DAY),
        ],
    ]
    for batch in batches:
        process_available(
            hourly_counters.start_hourly_counters(warehouse, landing.with_rows(*batch))
        )
    assert values(warehouse.read(hourly_counters.HOURLY_COUNTERS)) == [
        (1, NOON, 2, end_of_hour),
        (1, NOON + 2 * HOUR, 1, end_of_hour + 2 * HOUR),
        (1, NOON + DAY, 1, NOON + DAY),
    ]
    assert values(
        warehouse.read(hourly_counters.OUT_OF_WINDOW_ENVELOPES), "fetch_id"
    ) == [(2,), (6,)]
    for operator_id in (0, 1):
        reader = spark.read.format("statestore").option("operatorId", operator_id)
        state_df = reader.load(f"{warehouse.root}/streams/hourly_counters")
        assert values(state_df.select("key.hour_start").distinct()) == [(NOON + DAY,)]


def test_late_envelope_for_closed_window_is_quarantined(warehouse, landing):
    next_day_envelope = make_envelope(1, 1, NOON + DAY, at=NOON + DAY)
    batches = [
        [next_day_envelope],
        [
            make_envelope(2, 2, NOON, at=NOON),
            make_envelope(3, 3, NOON + DAY),
            next_day_envelope,
        ],
    ]
    for batch in batches:
        process_available(
            hourly_counters.start_hourly_counters(warehouse, landing.with_rows(*batch))
        )
    counters_df = warehouse.read(hourly_counters.HOURLY_COUNTERS)
    quarantined_df = warehouse.read(hourly_counters.OUT_OF_WINDOW_ENVELOPES)
    assert values(counters_df, "hour_start", "orders") == [(NOON + DAY, 1)]
    assert values(quarantined_df, "fetch_id", "reason") == [
        (2, "hour_closed"),
        (3, "untimely"),
    ]


def test_late_envelope_corrects_history_and_preserves_unaffected_keys(
    warehouse, landing
):
    def make_snapshot(fetch_id: int, hour: int, name: str) -> dict:
        return make_envelope(
            fetch_id, 1, NOON + hour * HOUR, Customer={"ID": 1, "FullName": name}
        )

    cycles = [
        (
            [
                make_snapshot(1, 1, "A"),
                make_snapshot(2, 3, "A"),
                make_snapshot(3, 5, "C"),
            ],
            [(1, "A"), (3, "C")],
        ),
        (
            [
                make_snapshot(4, 2, "B"),
                make_snapshot(5, 4, "C"),
                make_snapshot(1, 1, "A"),
            ],
            [(1, "A"), (4, "B"), (2, "A"), (5, "C")],
        ),
    ]
    for batch, expected in cycles:
        process_available(
            customer_versions.start_customer_versions(
                warehouse, landing.with_rows(*batch)
            )
        )
        versions = warehouse.read(customer_versions.LIVE_CUSTOMER_VERSIONS)
        assert values(
            versions, "version", "customer_key", "full_name", "is_current"
        ) == [
            (version, *row, version == len(expected))
            for version, row in enumerate(expected, 1)
        ]


def test_batch_is_retried_on_commit_conflict(spark, warehouse, landing):
    def apply_batch(batch_df) -> None:
        if not warehouse.has(ORDERS):
            store(Warehouse(spark, warehouse.root), ORDERS, [order(1)])
        warehouse.append(ENVELOPES, batch_df)

    process_available(
        start_stream(
            "copy", landing.with_rows(make_envelope(1, 1)), warehouse, apply_batch
        )
    )
    assert warehouse.read(ENVELOPES).count() == warehouse.read(ORDERS).count() == 1


def test_details_match_list_entries_regardless_of_arrival_order(
    spark, warehouse, landing, tmp_path
):
    page_landing = LandingZone(spark, tmp_path / "pages", PAGES)
    cycles = [
        (
            make_page(1, [(1, None), (2, NOON)]),
            [make_response(1, 1, None), make_envelope(2, 3)],
            ["failed", "waiting"],
        ),
        (
            make_page(2, [(3, NOON)]),
            [make_envelope(3, 1), make_response(4, 3, "")],
            ["matched", "waiting", "matched"],
        ),
    ]
    for page, envelopes, expected_states in cycles:
        process_available(
            detail_match.start_detail_match(
                warehouse, page_landing.with_rows(page), landing.with_rows(*envelopes)
            )
        )
        assert values(
            detail_match.get_match_states(warehouse), "order_id", "state"
        ) == list(enumerate(expected_states, 1))


def test_graceful_shutdown_completes_in_flight_batch(warehouse, landing):
    stop_event = Event()

    def apply_batch(batch_df) -> None:
        stop_event.set()
        for _ in range(4):
            warehouse.upsert(ENVELOPES, batch_df)

    query = start_stream(
        "copy", landing.with_rows(make_envelope(1, 1)), warehouse, apply_batch, "1 hour"
    )
    run_until(stop_event, query, check_seconds=0.01)
    assert not query.isActive
    assert Warehouse(warehouse.spark, warehouse.root).read(ENVELOPES).count() == 1


@pytest.mark.parametrize(
    "name, cycles", [("continuous_order_sync", 1), ("stream_order_dedup", 10)]
)
def test_result_is_independent_of_batch_count(spark, tiny_data, name, cycles):
    assert_matches_sql(
        getattr(streams, name)(spark, tiny_data, cycles), load_sql(name), tiny_data
    )
