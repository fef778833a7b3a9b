"""Test operators that split skewed groups against plain Python reference implementations."""

from __future__ import annotations

import math
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import NOON, make_df, order, values
from tillhouse.functions.orders import filter_sales
from tillhouse.operators import customer_metrics
from tillhouse.operators.customer_history import (
    build_version_history,
    join_versions_as_of,
)
from tillhouse.operators.customer_metrics import customer_order_metrics
from tillhouse.operators.ordering import (
    BLOCK_COLUMN,
    Ordering,
    count_rows_below,
    with_surrogate_keys,
)
from tillhouse.tables import CUSTOMER_VERSIONS, CUSTOMERS, ORDERS

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_running_sums_lag_and_lead_span_block_boundaries(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice([3] * 9 + [1, 2, 4]), step, rng.choice([None, -2, 5]))
        for step in range(400)
    ]
    ordering = Ordering(by=["team"], order=["step"])
    blocks_df = ordering.split(make_df(spark, "team int, step int, amount int", rows))
    assert blocks_df.filter("team = 3").select(BLOCK_COLUMN).distinct().count() > 4

    # The filter removes entire blocks from the middle of the skewed group.
    filtered_df = blocks_df.filter("step NOT BETWEEN 100 AND 300")
    result = ordering.running_sums(filtered_df, total=F.col("amount"))
    result = ordering.following(
        ordering.previous(result, "step", "before"), "step", "after"
    )
    expected = []
    for team in (1, 2, 3, 4):
        team_rows = [row for row in rows if row[0] == team and not 100 <= row[1] <= 300]
        steps = [None, *[step for _, step, _ in team_rows], None]
        for i, (_, step, _) in enumerate(team_rows):
            total = sum(amount or 0 for _, _, amount in team_rows[: i + 1])
            expected.append((team, step, total, steps[i], steps[i + 2]))
    assert values(result, "team", "step", "total", "before", "after") == expected


@pytest.mark.parametrize("stored, first", [([], 1), ([(7,), (900,)], 901)])
def test_new_surrogate_keys_are_consecutive_in_business_key_order(spark, stored, first):
    ids = random.Random(3).sample(range(-(10**15), 10**15), 500)
    df = make_df(spark, "id bigint", [(business_key,) for business_key in ids])
    keyed_df = with_surrogate_keys(
        df, "key", ["id"], make_df(spark, "key bigint", stored)
    )
    assert values(keyed_df, "key", "id") == list(enumerate(sorted(ids), first))


def test_count_rows_below_counts_strictly_smaller_values(spark):
    numbers = [0] * 200 + random.Random(4).choices(range(-50, 50), k=200)
    result = count_rows_below(
        make_df(spark, "value int", [(n,) for n in numbers]), "value"
    )
    assert dict(values(result)) == {
        n: sum(other < n for other in numbers) for n in numbers
    }


@pytest.mark.parametrize("crowded_instants", [False, True])
def test_customer_metrics_look_back_only_at_strictly_earlier_orders(
    spark, monkeypatch, crowded_instants
):
    monkeypatch.setattr(customer_metrics, "has_hot_keys", lambda *_: crowded_instants)
    rng = random.Random(5)
    orders = [
        order(
            order_id,
            NOON
            + timedelta(
                hours=rng.choice([0, 1, 12, 24, 24 * 9]), microseconds=rng.randint(0, 3)
            ),
            total=str(rng.randint(-5, 50)),
            customer_id=rng.choice([1, 1, 1, 2, order_id]),
        )
        for order_id in range(120)
    ]
    expected = []
    for current in orders:
        customer_orders = [
            row for row in orders if row["customer_id"] == current["customer_id"]
        ]
        created_at = current["creation_date"]
        prior_orders = [
            row for row in customer_orders if row["creation_date"] < created_at
        ]
        gap = created_at - max(
            [row["creation_date"] for row in prior_orders], default=created_at
        )
        daily_orders = sum(
            row["creation_date"].date() == created_at.date() for row in customer_orders
        )
        spend = sum(row["total"] for row in [*prior_orders, current])
        expected.append(
            (
                current["order_id"],
                len(prior_orders) + 1,
                spend,
                math.ceil(gap / timedelta(1)),
                daily_orders,
            )
        )
    metrics = customer_order_metrics(
        filter_sales(make_df(spark, ORDERS, [*orders, order(999, None)]))
    )
    columns = [
        "running_order_count",
        "running_total_spend",
        "days_since_last_order",
        "daily_orders",
    ]
    assert values(metrics, "order_id", *columns) == expected


def test_as_of_join_selects_latest_valid_version_when_versions_overlap(spark):
    rng = random.Random(6)

    def random_timestamp():
        return NOON + timedelta(days=rng.randint(0, 200))

    versions = []
    for key in range(150):
        start = random_timestamp()
        end = (
            None
            if key % 40 == 0
            else start + timedelta(days=rng.choice([-1, 0, 1, 2, 3, 60]))
        )
        customer_id = rng.choice([1] * 8 + [2, 3])
        versions.append(
            {
                "customer_key": key,
                "customer_id": customer_id,
                "effective_date": start,
                "expiration_date": end,
            }
        )
    orders = [
        order(i, random_timestamp(), customer_id=rng.randint(1, 4)) for i in range(600)
    ]

    def get_expected_key(order_row: dict) -> int | None:
        created_at = order_row["creation_date"]
        valid_versions = [
            (version["effective_date"], version["customer_key"])
            for version in versions
            if version["customer_id"] == order_row["customer_id"]
            and version["effective_date"]
            <= created_at
            < (version["expiration_date"] or created_at.max)
        ]
        return max(valid_versions)[1] if valid_versions else None

    result = join_versions_as_of(
        make_df(spark, ORDERS, orders), make_df(spark, CUSTOMER_VERSIONS, versions)
    )
    assert values(result, "order_id", "customer_key") == [
        (row["order_id"], get_expected_key(row)) for row in orders
    ]


def test_reverting_to_previous_attributes_creates_new_version(spark):
    names = [None] * 40 + ["Pat"] * 40 + ["pat"] + ["Pat"] * 40
    timestamps = [NOON + timedelta(minutes=i // 2) for i in range(len(names))]
    snapshots = [
        {
            "customer_id": 1,
            "full_name": name,
            "fetch_id": i,
            "fetched_at": timestamps[i],
        }
        for i, name in enumerate(names)
    ]
    history = build_version_history(make_df(spark, CUSTOMERS, snapshots * 2))
    assert values(
        history,
        "version",
        "full_name",
        "effective_date",
        "expiration_date",
        "is_current",
    ) == [
        (1, None, timestamps[0], timestamps[40], False),
        (2, "Pat", timestamps[40], timestamps[80], False),
        (3, "pat", timestamps[80], timestamps[80], False),
        (4, "Pat", timestamps[80], None, True),
    ]
