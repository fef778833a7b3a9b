"""The list scan matches a sequential reference implementation."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from tests.builders import NOON, checkpoint, make_df, order, make_page, values
from tillhouse.operators.list_scan import (
    QUICK_SYNC,
    REGULAR_SYNC,
    FULL_SCAN,
    StopRules,
    orders_to_fetch,
    scan_report,
)
from tillhouse.tables import CHECKPOINTS, ORDERS, PAGES


def get_order_time(order_id: int) -> datetime:
    return NOON + timedelta(minutes=order_id % 1000 // 2)


def generate_list_pages(
    rng: random.Random, restaurant_id: int
) -> list[list[tuple] | None]:
    """Generate descending ID pages with duplicate, out-of-order and invalid entries and failures."""
    entries = []
    for order_id in range(
        restaurant_id * 1000 + (600 if restaurant_id == 1 else 60),
        restaurant_id * 1000,
        -1,
    ):
        entries.append((order_id, get_order_time(order_id)))
        anomaly_index = rng.randint(0, 70)
        anomalies = [
            (None, NOON),
            (order_id, None),
            rng.choice(entries),
            (order_id + 300, get_order_time(999)),
        ]
        entries += anomalies[anomaly_index : anomaly_index + 1]
    if restaurant_id % 5 == 0:
        entries.insert(
            rng.randrange(len(entries)), (restaurant_id, datetime(2019, 12, 31))
        )
    pages = [entries[start : start + 10] for start in range(0, len(entries), 10)]
    pages.insert(rng.randrange(len(pages)), [] if restaurant_id % 4 == 0 else None)
    return pages


def reference_scan(
    pages, last_id: int | None, rules: StopRules, stored_ids: set[int] | None
) -> list[int]:
    ids_to_fetch, seen_ids = [], set()
    consecutive_known = 0
    is_counting = not rules.from_checkpoint
    for entries in pages[: rules.last_page]:
        if entries == []:
            break
        for order_id, created_at in entries or []:
            if order_id is None or created_at is None:
                continue
            is_known = last_id is not None and (created_at, order_id) <= (
                get_order_time(last_id),
                last_id,
            )
            is_known |= stored_ids is not None and order_id in stored_ids | seen_ids
            seen_ids.add(order_id)
            is_counting |= order_id == last_id
            consecutive_known = consecutive_known + 1 if is_known and is_counting else 0
            if consecutive_known == rules.known_in_a_row or created_at < (
                rules.horizon or created_at
            ):
                return ids_to_fetch
            if stored_ids is None or not is_known:
                ids_to_fetch.append(order_id)
    return ids_to_fetch


@pytest.mark.parametrize(
    "rules, duplicate_checks",
    [
        (REGULAR_SYNC, False),
        (REGULAR_SYNC, True),
        (QUICK_SYNC, False),
        (FULL_SCAN, False),
        (StopRules(known_in_a_row=3, from_checkpoint=False), True),
    ],
)
def test_scan_matches_reference_implementation(
    spark, many_partitions, rules, duplicate_checks
):
    rng = random.Random(8)
    order_lists = {
        restaurant_id: generate_list_pages(rng, restaurant_id)
        for restaurant_id in range(1, 22)
    }
    last_ids = {i: i * 1000 + rng.randint(15, 70) for i in order_lists if i % 7}
    stored_ids = (
        set(rng.sample(range(1000, 22_000), 6000)) if duplicate_checks else None
    )
    pages = [
        make_page(restaurant_id * 1000 + index, entries, restaurant_id, index)
        for restaurant_id, restaurant_pages in order_lists.items()
        for index, entries in enumerate(restaurant_pages, 1)
    ]
    actual = orders_to_fetch(
        make_df(spark, PAGES, pages + pages[::3]),
        make_df(
            spark,
            CHECKPOINTS,
            [
                checkpoint(i, last_id, get_order_time(last_id))
                for i, last_id in last_ids.items()
            ],
        ),
        rules,
        stored_ids and make_df(spark, ORDERS, map(order, stored_ids)),
    )
    expected = [
        (restaurant_id, order_id)
        for restaurant_id, restaurant_pages in order_lists.items()
        for order_id in reference_scan(
            restaurant_pages, last_ids.get(restaurant_id), rules, stored_ids
        )
    ]
    sorted_rows = values(actual, "restaurant_id", "list_position", "order_id")
    assert [
        (restaurant_id, order_id) for restaurant_id, _, order_id in sorted_rows
    ] == expected


def test_scan_report_counts_partially_read_pages_and_stopping_entry(spark):
    known_entries = [
        (order_id, get_order_time(order_id)) for order_id in range(40, 20, -1)
    ]
    pages = [
        make_page(1, [(None, None)]),
        make_page(2, [(50, get_order_time(50)), (51, get_order_time(50))]),
        make_page(3, known_entries[:10]),
        make_page(4, known_entries[10:]),
        make_page(5, None, restaurant_id=2),
    ]
    checkpoints = make_df(spark, CHECKPOINTS, [checkpoint(1, 45, get_order_time(45))])
    report = scan_report(make_df(spark, PAGES, pages), checkpoints, QUICK_SYNC)
    assert values(report) == [
        (1, 3, 2, 10, 51, get_order_time(50)),
        (2, 0, 0, 0, None, None),
    ]
