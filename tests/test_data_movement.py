"""Large loads match small loads while minimizing shuffles, broadcasts and writes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import make_envelope, make_df, order, store, values
from tests.comparison import assert_same_rows
from tillhouse.functions.orders import filter_sales
from tillhouse.operators import customer_metrics, restaurant_metrics
from tillhouse.operators.dimensions import build_payment_method_members
from tillhouse.operators.facts import validate_payments
from tillhouse.plans.ingest import merge_latest
from tillhouse.plans.sync import _parse_requested_envelopes
from tillhouse.session import temporary_setting
from tillhouse.sources.envelopes import parse_valid_envelopes
from tillhouse.sources.keys import KeySet
from tillhouse.sources.scratch import materialize
from tillhouse.tables import ENVELOPES, ORDERS, PAYMENTS, Table

STOCK = Table("stock", ["item"], {"item": "bigint", "amount": "bigint"})


@pytest.fixture
def large_batches(spark, monkeypatch) -> Iterator[None]:
    """Treat every key set as too large to inline or broadcast, and every table as large."""
    monkeypatch.setattr("tillhouse.sources.keys.FEW_KEYS", 0)
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", 1):
        yield


@pytest.fixture
def count_steps(capsys):
    def count_plan_nodes(df: DataFrame, node_pattern: str) -> int:
        df.explain("formatted")
        return len(
            re.findall(
                rf"^\(\d+\) {node_pattern}\b", capsys.readouterr().out, re.MULTILINE
            )
        )

    return count_plan_nodes


@pytest.fixture(scope="module")
def sales(spark) -> DataFrame:
    """Synthetic sales with tied timestamps. Customer 1 has half, restaurant 1 a third."""
    orders = spark.range(600).selectExpr(
        "id AS order_id",
        "if(id % 3 = 0, 1, id % 11) AS restaurant_id",
        "if(id % 2 = 0, 1, id % 37) AS customer_id",
        "timestampadd(MINUTE, id * id % 401 * 20, TIMESTAMP_NTZ '2025-06-02') AS creation_date",
        "CAST(id % 53 / 4 - 1 AS decimal(18,2)) AS total",
        "CAST(id % 3 AS decimal(18,2)) AS discount",
        "nullif(id % 4, 0) AS used_points",
        "nullif(id % 6, 0) AS review_rating",
        "nullif(id % 5, 0) AS promotion_id",
        "id % 2 + 1 AS delivery_type",
    )
    return filter_sales(orders)


@pytest.fixture(scope="module")
def payments(spark) -> DataFrame:
    return make_df(spark, PAYMENTS, [(i, i // 2, 1, 1, i % 5) for i in range(900)])


def test_large_upsert_preserves_file_grouping_of_unchanged_rows(
    spark, warehouse, large_batches
):
    for remainder in (0, 1):
        items = spark.range(remainder, 20_000, 2, 1)
        warehouse.append(
            STOCK, items.selectExpr("id AS item", f"{remainder} AS amount")
        )
    warehouse.upsert(
        STOCK, spark.range(0, 21_000, 21).selectExpr("id AS item", "9 AS amount")
    )

    expected = {item: item % 2 for item in range(20_000)} | dict.fromkeys(
        range(0, 21_000, 21), 9
    )
    assert values(warehouse.read(STOCK)) == sorted(expected.items())
    files = [
        pq.read_table(urlsplit(path).path) for path in warehouse.locations()["stock"]
    ]
    assert (
        sum(len(file) for file in files if len(file["amount"].unique()) == 1) > 18_000
    )


@pytest.mark.parametrize("most_blocks", [1000, 1])
def test_key_prefilter_matches_semi_and_anti_joins(
    spark, large_batches, monkeypatch, most_blocks
):
    """Cover duplicate, null and differently typed keys. A one-block prefilter passes every row."""
    monkeypatch.setattr("tillhouse.operators.key_screen.MOST_BLOCKS", most_blocks)
    df = spark.range(6000).selectExpr("nullif(id % 2000, 0) AS key", "id")
    keys_df = spark.range(900).selectExpr("int(nullif(id % 600 * 3, 0)) AS key")
    keys = KeySet(keys_df)
    for row_id in (["id"], ["key"]):
        assert_same_rows(keys.matching(df, row_id), df.join(keys_df, "key", "semi"))
        assert_same_rows(keys.others(df, row_id), df.join(keys_df, "key", "anti"))


def test_requested_envelopes_are_parsed_without_a_shuffle(
    spark, large_batches, count_steps
):
    raw_df = make_df(spark, ENVELOPES, [make_envelope(i, i // 2) for i in range(12)])
    parsed = _parse_requested_envelopes(
        raw_df, KeySet(spark.range(0, 9, 2).toDF("order_id"))
    )
    assert count_steps(parsed, "Exchange") == 0
    assert values(parsed, "fetch_id") == [(0,), (1,), (4,), (5,), (8,), (9,)]


def test_large_merge_keeps_latest_fetches_without_a_shuffle(
    spark, warehouse, large_batches, count_steps, monkeypatch
):
    monkeypatch.setattr("tillhouse.sources.keys.FEW_KEYS", 1)
    lineage = {name: make_envelope(5, 0)[name] for name in ("fetch_id", "fetched_at")}
    store(
        warehouse,
        ORDERS,
        [order(1), order(2, **lineage), order(3, **lineage), order(5)],
    )
    fetches = [
        make_envelope(fetch_id, order_id, Status=9)
        for order_id, fetch_id in enumerate((1, 2, 6, 7), 1)
    ]
    envelopes = materialize(parse_valid_envelopes(make_df(spark, ENVELOPES, fetches)))
    original_rewrite = warehouse.rewrite
    shuffle_counts = []

    def rewrite_spy(table: Table, keys: KeySet, df: DataFrame) -> None:
        shuffle_counts.append(count_steps(df, "Exchange"))
        original_rewrite(table, keys, df)

    monkeypatch.setattr(warehouse, "rewrite", rewrite_spy)
    merge_latest(warehouse, ORDERS, envelopes)
    assert shuffle_counts == [0]
    statuses = dict(values(warehouse.read(ORDERS), "order_id", "status"))
    assert statuses == {1: 9, 2: 4, 3: 9, 4: 9, 5: 4}


def test_customer_metrics_shuffle_sales_once(sales, count_steps):
    assert count_steps(customer_metrics.customer_order_metrics(sales), "Exchange") == 1


@pytest.mark.parametrize("crowded_hours", [False, True])
def test_hot_key_handling_preserves_customer_metrics(
    spark, sales, monkeypatch, crowded_hours
):
    customers = spark.range(30).selectExpr(
        "id AS customer_id", "DATE '2025-06-04' AS since"
    )
    expected = customer_metrics.customer_order_metrics(sales).join(
        customers, "customer_id"
    )
    monkeypatch.setattr(
        customer_metrics, "hot_key_test", lambda _, key: F.col(key) == 1
    )
    monkeypatch.setattr(customer_metrics, "has_hot_keys", lambda *_: crowded_hours)
    actual = customer_metrics.customer_order_metrics(sales, customers, "day >= since")
    assert_same_rows(actual, expected.filter("day >= since"))


def test_restaurant_days_shuffle_once_after_join(
    sales, payments, count_steps, monkeypatch
):
    daily_df = restaurant_metrics.restaurant_days(sales, payments)
    assert count_steps(daily_df, "(?:Broadcast)?Exchange") == 3
    monkeypatch.setattr(
        restaurant_metrics, "hot_key_test", lambda _, key: F.col(key) == 1
    )
    assert_same_rows(restaurant_metrics.restaurant_days(sales, payments), daily_df)


def test_replace_can_skip_range_partitioning(spark, warehouse):
    store(warehouse, STOCK, [(9, 9)])
    df = spark.range(0, 4, 1, 2).selectExpr("id * 3 % 4 AS item", "id AS amount")
    warehouse.replace(STOCK, df, in_ranges=False)
    files = [
        pq.read_table(urlsplit(path).path) for path in warehouse.locations()["stock"]
    ]
    assert sorted(file["item"].to_pylist() for file in files) == [[0, 3], [1, 2]]


def test_tables_and_packed_staging_files_use_less_disk(spark, warehouse):
    def get_first_column_bytes(df: DataFrame) -> int:
        footers = [pq.read_metadata(urlsplit(path).path) for path in df.inputFiles()]
        row_groups = [
            footer.row_group(i)
            for footer in footers
            for i in range(footer.num_row_groups)
        ]
        return sum(group.column(0).total_compressed_size for group in row_groups)

    df = spark.range(20_000).selectExpr("id AS item", "id AS amount")
    baseline_bytes = get_first_column_bytes(materialize(df))
    for packed_df in (warehouse.append(STOCK, df), materialize(df, packed=True)):
        assert get_first_column_bytes(packed_df) < baseline_bytes / 2
        assert_same_rows(packed_df, df)


def test_order_level_data_is_not_broadcast(spark, sales, payments, count_steps):
    orders = materialize(sales)
    facts = orders.selectExpr(
        "order_id", "1 order_key", "2 datetime_key", "3 restaurant_key"
    )
    order_ids = KeySet(spark.range(100_000).toDF("order_id"))
    joins = [
        validate_payments(payments, facts),
        build_payment_method_members(payments, orders),
        restaurant_metrics.compute_daily_metrics(orders, materialize(payments)),
        order_ids.matching(orders, ORDERS.key),
        order_ids.others(orders, ORDERS.key),
    ]
    assert [count_steps(df, "BroadcastExchange") for df in joins] == [0] * len(joins)
