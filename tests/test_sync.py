"""Tests for sync cycles and checkpoint maintenance."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.builders import (
    NOON,
    NOW,
    checkpoint,
    make_envelope,
    make_response,
    make_df,
    order,
    make_page,
    store,
    values,
)
from tillhouse.operators.checkpoints import START_DATE
from tillhouse.operators.list_scan import QUICK_SYNC
from tillhouse.plans import checkpoints, sync
from tillhouse.plans.ingest import ingest_envelopes
from tillhouse.sources.envelopes import parse_valid_envelopes
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    CHECKPOINTS,
    ENVELOPES,
    FACT_ORDERS,
    FAILED_ORDERS,
    FAILED_PAGES,
    ORDERS,
    PAGES,
    RESTAURANTS,
)

HOUR = timedelta(hours=1)
CHECKPOINT_COLUMNS = [
    "restaurant_id",
    "last_order_id",
    "last_order_date",
    "total_orders_synced",
]


def test_interrupted_cycle_rolls_back_and_resync_recovers_failed_orders(
    spark, warehouse, monkeypatch
):
    store(warehouse, CHECKPOINTS, [checkpoint(2, 9, NOON, 5)])
    order_times = {order_id: NOON + order_id * HOUR for order_id in (4, 3, 2, 1)}
    pages_df = make_df(spark, PAGES, [make_page(1, order_times.items())])
    envelopes = [
        make_envelope(1, 1, at=order_times[1]),
        make_response(2, 2, None),
        make_envelope(3, 3, at=order_times[3]),
        make_envelope(4, 99),
    ]

    def interrupt(*_) -> None:
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(sync, "record_progress", interrupt)
        sync.run_sync_cycle(
            warehouse, pages_df, make_df(spark, ENVELOPES, envelopes), NOW
        )
    assert list(Warehouse(spark, warehouse.root).locations()) == [CHECKPOINTS.name]

    report = sync.run_sync_cycle(
        warehouse, pages_df, make_df(spark, ENVELOPES, envelopes), NOW
    )
    assert values(report, "restaurant_name", "synced", "failed") == [
        ("Restaurant 1", 2, 2)
    ]
    assert values(warehouse.read(FACT_ORDERS), "order_id") == [(1,), (3,)]
    assert values(warehouse.read(FAILED_ORDERS)) == [
        (1, 2, "unreadable"),
        (1, 4, "no_envelope"),
    ]
    assert values(warehouse.read(CHECKPOINTS), *CHECKPOINT_COLUMNS) == [
        (1, 3, order_times[3], 2),
        (2, 9, NOON, 5),
    ]

    envelopes.append(make_envelope(5, 2, at=order_times[2]))
    report = sync.resync(
        warehouse,
        pages_df,
        make_df(spark, ENVELOPES, envelopes),
        NOW,
        restaurant_ids=[1],
    )
    assert values(report, "synced", "failed", "reloaded") == [(3, 1, 2)]
    assert values(warehouse.read(FACT_ORDERS), "order_id") == [(1,), (2,), (3,)]
    assert values(warehouse.read(FAILED_ORDERS), "order_id") == [(4,)]
    assert values(warehouse.read(CHECKPOINTS), *CHECKPOINT_COLUMNS) == [
        (1, 3, order_times[3], 5),
        (2, 9, NOON, 5),
    ]


def test_late_arriving_stale_envelope_does_not_overwrite_newer_data(spark, warehouse):
    newer = make_envelope(1, 1, NOW, Status=5)
    older = make_envelope(2, 1, NOW - HOUR, Status=1)
    for envelope in (newer, older):
        ingest_envelopes(warehouse, make_df(spark, ENVELOPES, [envelope]))
    assert values(warehouse.read(ORDERS), "status") == [(5,)]


def test_advance_checkpoints_is_idempotent_and_monotonic(spark, warehouse):
    store(
        warehouse,
        CHECKPOINTS,
        [checkpoint(1, 5, NOON, None), checkpoint(2, 50, NOON, 3)],
    )
    envelopes = [
        make_envelope(1, 4),
        make_envelope(2, 6),
        make_envelope(3, 6),
        make_envelope(4, 7, restaurant=2),
    ]
    for _ in range(2):
        checkpoints.advance_checkpoints(
            warehouse, parse_valid_envelopes(make_df(spark, ENVELOPES, envelopes)), NOW
        )
        assert values(warehouse.read(CHECKPOINTS), *CHECKPOINT_COLUMNS) == [
            (1, 6, NOON, 2),
            (2, 50, NOON, 3),
        ]


@pytest.mark.parametrize(
    "job, arguments, expected",
    [
        (checkpoints.reset_checkpoints, [], (1, 0, START_DATE, 7)),
        (checkpoints.rewind_checkpoints, [NOON + HOUR], (1, 2, NOON, 7)),
        (checkpoints.set_to_first_order, [NOON.date()], (1, 2, NOON, 2)),
    ],
)
def test_checkpoint_jobs_support_dry_run_and_restaurant_filter(
    warehouse, job, arguments, expected
):
    store(
        warehouse,
        ORDERS,
        [
            order(1, None),
            order(2, NOON),
            order(3, NOON + HOUR),
            order(4, restaurant_id=2),
        ],
    )
    store(warehouse, CHECKPOINTS, [checkpoint(1, 9, NOW, 7), checkpoint(2, 9, NOW, 7)])

    assert values(
        job(warehouse, *arguments, NOW, [1], dry_run=True), *CHECKPOINT_COLUMNS
    ) == [expected]
    assert values(warehouse.read(CHECKPOINTS), *CHECKPOINT_COLUMNS) == [
        (1, 9, NOW, 7),
        (2, 9, NOW, 7),
    ]
    job(warehouse, *arguments, NOW, [1])
    assert values(warehouse.read(CHECKPOINTS), *CHECKPOINT_COLUMNS) == [
        expected,
        (2, 9, NOW, 7),
    ]


def test_migration_without_trackers_creates_initial_checkpoint_per_restaurant(
    warehouse,
):
    store(warehouse, RESTAURANTS, [(1, "One"), (2, None)])
    checkpoints.migrate_page_trackers(warehouse, NOW)
    assert checkpoints.migrate_page_trackers(warehouse, NOW).isEmpty()
    assert values(warehouse.read(CHECKPOINTS), *CHECKPOINT_COLUMNS) == [
        (1, 0, START_DATE, 0),
        (2, 0, START_DATE, 0),
    ]


def test_regular_sync_backfills_orders_beyond_quick_sync_page_limit(spark, warehouse):
    """Restaurant 1 has 100 new orders, 2 has a failed page, and 3 is fully scanned."""
    store(warehouse, CHECKPOINTS, [checkpoint(1, 20, NOON + 20 * HOUR)])
    listed_orders = [
        (order_id, NOON + order_id * HOUR) for order_id in range(120, 0, -1)
    ]
    pages = [make_page(i + 1, listed_orders[10 * i : 10 * i + 10]) for i in range(12)]
    pages += [
        make_page(21, [(201, NOON)], 2, 1),
        make_page(22, None, 2, 2),
        make_page(23, [], 2, 3),
    ]
    pages += [make_page(31, [(301, NOON)], 3, 1), make_page(32, [], 3, 2)]
    envelopes = [
        make_envelope(order_id, order_id, at=created_at)
        for order_id, created_at in [*listed_orders, (201, NOON)]
    ]
    envelopes.append(make_envelope(301, 301, Status=None))
    responses = make_df(spark, PAGES, pages), make_df(spark, ENVELOPES, envelopes)

    quick_report = sync.run_sync_cycle(warehouse, *responses, NOW, True, QUICK_SYNC)
    assert values(quick_report, "restaurant_id", "last_order_id") == [
        (1, 20),
        (2, 0),
        (3, 301),
    ]
    assert values(sync.build_cycle_report(warehouse, NOW)) == [
        (None, 7, 1, 0, 0, 52, 51),
        (1, 5, 0, 0, 0, 50, 50),
        (2, 1, 1, 0, 0, 1, 1),
        (3, 1, 0, 0, 0, 1, 0),
    ]
    assert values(warehouse.read(FAILED_PAGES)) == [(22, 2, 2, NOW)]

    sync.run_sync_cycle(warehouse, *responses, NOW + HOUR, duplicate_checks=True)
    assert (
        warehouse.read(FACT_ORDERS).filter("order_id BETWEEN 21 AND 120").count() == 100
    )
    assert values(sync.build_cycle_report(warehouse, NOW + HOUR))[1] == (
        1,
        11,
        0,
        60,
        0,
        50,
        50,
    )
