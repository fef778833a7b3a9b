"""Surrogate key lookups shuffle IDs, not wide rows, when dimensions are too large to broadcast.

All orders, payments and dimension members are synthetic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import NOW, make_df, order, store, values
from tests.comparison import assert_same_rows
from tillhouse.functions.orders import filter_sales
from tillhouse.operators.customer_metrics import customer_order_metrics
from tillhouse.operators.dimensions import build_payment_method_members
from tillhouse.operators.facts import build_order_facts, validate_orders
from tillhouse.operators.restaurant_metrics import restaurant_days
from tillhouse.plans.dimensions import load_customers, read_restaurant_keys
from tillhouse.plans.facts import load_payment_facts
from tillhouse.plans.metrics import load_customer_metrics
from tillhouse.session import temporary_setting
from tillhouse.tables import (
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_PAYMENT_METHOD,
    DIM_RESTAURANT,
    FACT_CUSTOMER_METRICS,
    FACT_ORDERS,
    FACT_PAYMENTS,
    ORDERS,
    PAYMENTS,
    REJECTED_PAYMENTS,
    Table,
)


@pytest.fixture(autouse=True)
def nothing_is_broadcast(spark) -> Iterator[None]:
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", 1):
        yield


@pytest.fixture
def shuffles_of(capsys):
    def count_column_shuffles(df: DataFrame, column: str) -> int:
        df.explain("formatted")
        return len(
            re.findall(rf"\) Exchange\nInput .*\b{column}#", capsys.readouterr().out)
        )

    return count_column_shuffles


@pytest.fixture
def given_to(warehouse, monkeypatch):
    """Spy on a warehouse write method and capture the DataFrame passed for each table."""

    def capture_writes(method: str) -> dict[Table, DataFrame]:
        original_write = getattr(warehouse, method)
        captured = {}

        def write_spy(table: Table, df: DataFrame, **options):
            captured[table] = df
            return original_write(table, df, **options)

        monkeypatch.setattr(warehouse, method, write_spy)
        return captured

    return capture_writes


@pytest.fixture(params=[False, True], ids=["even", "frequent"])
def orders(spark, request, monkeypatch) -> DataFrame:
    """Orders with null and skewed IDs. The skewed IDs count as hot keys in the "frequent" case."""
    if request.param:
        monkeypatch.setattr("tillhouse.operators.lookup.SAMPLED_SHARE", 1.0)
        monkeypatch.setattr("tillhouse.operators.lookup.HOT_KEY_ROWS", 20)
    rows = [
        order(
            order_id,
            restaurant_id=order_id % 5 or None,
            customer_id=1 if order_id % 2 else order_id % 19 or None,
            promotion_id=order_id % 3 or None,
        )
        for order_id in range(300)
    ]
    return make_df(spark, ORDERS, rows)


def test_restaurant_and_customer_lookups_shuffle_orders_once(
    spark, orders, shuffles_of
):
    """Cover missing, duplicate and null dimension members."""
    members = [(1, 11), (2, 12), (2, 13), (3, 14), (None, 15)]
    restaurants = make_df(spark, "restaurant_id bigint, restaurant_key bigint", members)
    customers = make_df(spark, "customer_id bigint, customer_key bigint", members)
    validated = validate_orders(orders, restaurants, customers)

    joined = orders.join(restaurants, "restaurant_id", "left")
    expected = joined.join(customers, "customer_id", "left").selectExpr(
        "*",
        """CASE
            WHEN restaurant_key IS NULL THEN 'unknown_restaurant'
            WHEN customer_key IS NULL THEN 'unknown_customer'
        END AS reason""",
    )
    assert_same_rows(validated.select(expected.columns), expected)
    assert shuffles_of(validated, "total") == 1


def test_orders_without_a_promotion_keep_their_partition_grouping(
    spark, orders, tmp_path
):
    orders.withColumn("reason", F.lit(None).cast("string")).write.parquet(
        f"{tmp_path}/orders"
    )
    validated = spark.read.parquet(f"{tmp_path}/orders").select(
        "*", "_metadata.file_name"
    )
    facts = build_order_facts(
        validated, make_df(spark, "promotion_id bigint, promotion_key int", [(1, 7)])
    )

    expected = [(i, 7, True) if i % 3 == 1 else (i, None, False) for i in range(300)]
    assert (
        values(facts, "order_id", "promotion_key", "is_promotion_applied") == expected
    )
    rows = facts.select("promotion_id", "file_name", F.spark_partition_id()).collect()
    assignments = {
        (file, partition)
        for promotion_id, file, partition in rows
        if promotion_id is None
    }
    files, partitions = map(set, zip(*assignments))
    assert len(assignments) == len(files) == len(partitions) > 1


def test_validated_payments_are_not_reshuffled(warehouse, given_to, shuffles_of):
    id_columns = ["payment_id", "order_id", "restaurant_id", "payment_method_id"]
    payments = [
        (1, 1, 1, 1),
        (2, 1, 2, 1),
        (3, 1, 1, None),
        (4, 9, 1, 1),
        (5, None, 1, None),
    ]
    common_fields = {"sub_total": 10, "amount": 10, "status": 1}
    store(
        warehouse,
        PAYMENTS,
        [dict(zip(id_columns, row)) | common_fields for row in payments],
    )
    store(warehouse, FACT_ORDERS, [(1, 1)])
    store(warehouse, DIM_PAYMENT_METHOD, [(1, 1, 7), (2, 1, 8)])
    appended = given_to("append")
    load_payment_facts(warehouse)

    facts = warehouse.read(FACT_PAYMENTS)
    assert values(facts, "payment_id", "order_key", "payment_method_key") == [
        (1, 1, 7),
        (2, 1, 8),
    ]
    assert values(warehouse.read(REJECTED_PAYMENTS), "payment_id", "reason") == [
        (3, "missing_value"),
        (4, "no_order_fact"),
        (5, "no_order_fact"),
    ]
    assert shuffles_of(appended[FACT_PAYMENTS], "payment_id") == 0


def test_restaurant_lookup_does_not_shuffle_customer_metrics(
    warehouse, given_to, shuffles_of
):
    store(warehouse, ORDERS, [order(1), order(2, restaurant_id=2)])
    store(warehouse, DIM_RESTAURANT, [(1, 11)])
    replaced = given_to("replace")
    load_customer_metrics(warehouse)

    metrics = warehouse.read(FACT_CUSTOMER_METRICS)
    assert values(metrics, "order_id", "restaurant_key") == [(1, 11), (2, None)]
    assert shuffles_of(replaced[FACT_CUSTOMER_METRICS], "running_total_spend") == 0


@pytest.mark.parametrize("last_id", [3, 2], ids=["unique", "repeated"])
def test_restaurant_lookup_preserves_customer_history(warehouse, orders, last_id):
    warehouse.append(ORDERS, orders)
    store(warehouse, DIM_RESTAURANT, [(None, 10), (1, 11), (2, 12), (last_id, 13)])
    load_customer_metrics(warehouse)

    metrics = customer_order_metrics(filter_sales(orders))
    expected = metrics.join(read_restaurant_keys(warehouse), "restaurant_id", "left")
    expected = FACT_CUSTOMER_METRICS.conform(
        expected.withColumn("customer_key", F.lit(None))
    )
    assert_same_rows(warehouse.read(FACT_CUSTOMER_METRICS), expected)


def test_restaurant_lookup_does_not_shuffle_customer_details(
    warehouse, given_to, shuffles_of
):
    store(warehouse, CUSTOMERS, [(1, 1, "First"), (2, 2, "Second")])
    store(warehouse, ORDERS, [order(1)])
    store(warehouse, DIM_RESTAURANT, [(1, 11)])
    upserted = given_to("upsert")
    load_customers(warehouse, NOW)

    members = values(
        warehouse.read(DIM_CUSTOMER), "customer_key", "full_name", "restaurant_key"
    )
    assert members == [(1, "First", 11), (2, "Second", None)]
    assert shuffles_of(upserted[DIM_CUSTOMER], "full_name") == 1


def test_restaurant_days_shuffle_hours_instead_of_timestamps(
    spark, orders, shuffles_of
):
    daily_df = restaurant_days(filter_sales(orders), make_df(spark, PAYMENTS, [(1, 1)]))
    totals = values(daily_df, "total_orders", "orders_with_promotion", "peak_hour")
    assert totals == [(60, 40, 12)] * 5
    assert (
        shuffles_of(daily_df, "creation_date")
        == shuffles_of(daily_df, "promotion_id")
        == 0
    )


def test_payment_methods_shuffle_only_dimension_attributes(spark, shuffles_of):
    columns = ["payment_id", "order_id", "payment_method_name", "extra_charge"]
    payments = [(1, 1, "Undated", 0), (2, 2, "First", 1), (3, 2, "Also first day", 0)]
    method = {"restaurant_id": 1, "payment_method_id": 1}
    members = build_payment_method_members(
        make_df(
            spark, PAYMENTS, [dict(zip(columns, row)) | method for row in payments]
        ),
        make_df(spark, ORDERS, [order(1, None), order(2)]),
    )
    assert values(members, "payment_method_name", "requires_extra_charge") == [
        ("First", True)
    ]
    assert shuffles_of(members, "extra_charge") == 0
