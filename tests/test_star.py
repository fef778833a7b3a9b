"""Test full loads, idempotent reloads and incremental loads of the star schema."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

import pytest

from tests.builders import (
    NOON,
    NOW,
    make_envelope,
    make_response,
    make_df,
    order,
    make_payment,
    store,
    values,
)
from tests.comparison import assert_same_rows, connect_duckdb
from tillhouse.functions.orders import filter_sales
from tillhouse.marts.star_reports import monthly_sales, reconcile_sales
from tillhouse.operators.ledger import METRIC_TYPES, find_pending_work
from tillhouse.operators.restaurant_metrics import (
    compute_daily_metrics,
    with_cumulative_rating,
)
from tillhouse.plans import dimensions, metrics, star
from tillhouse.plans.ledger import delete_ledger_entries
from tillhouse.queries.star import star_integrity_report
from tillhouse.session import run_concurrently, temporary_setting
from tillhouse.sources.envelopes import parse_envelopes
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_PROMOTION,
    DIM_RESTAURANT,
    DIMENSIONS,
    ENVELOPES,
    FACT_CUSTOMER_METRICS,
    FACT_ORDERS,
    FACT_PAYMENTS,
    FACT_RESTAURANT_METRICS,
    FACTS,
    LEDGER,
    OPERATIONAL_TABLES,
    ORDERS,
    PAYMENTS,
    REJECTED_ENVELOPES,
    REJECTED_ORDERS,
    REJECTED_PAYMENTS,
    RESTAURANTS,
    UNRESOLVED_KEYS,
)

DAY = timedelta(days=1)
ALL_TABLES = (
    *OPERATIONAL_TABLES,
    *DIMENSIONS,
    *FACTS,
    LEDGER,
    REJECTED_ORDERS,
    REJECTED_PAYMENTS,
    REJECTED_ENVELOPES,
    *UNRESOLVED_KEYS.values(),
)

STORED_ORDERS = [
    order(1, NOON, review_rating=5),
    order(2, NOON + DAY, customer_id=2),
    order(3, NOON + 2 * DAY),
    order(4, NOON + 9 * DAY),
    order(5, NOON, restaurant_id=7, customer_id=3),
    order(6, NOON, restaurant_id=2, customer_id=8),
    order(7, NOON, restaurant_id=2, customer_id=3, status=None),
    order(8, None, customer_id=3),
]
BATCH = [
    make_envelope(0, 1, ReviewRating=5, Payments=[make_payment(4, 4)]),
    make_envelope(1, 2, at=NOON + 3 * DAY, Total=99),
    make_envelope(2, 3, at=NOON + 2 * DAY, Total=None),
    make_envelope(3, 7, restaurant=2, customer=3),
    make_envelope(4, 10, at=NOON - DAY, ReviewRating=1, Status=None),
    make_envelope(
        5,
        10,
        at=NOON - DAY,
        ReviewRating=1,
        Status=2,
        Promotion={"ID": 4, "Name": "First"},
    ),
    make_envelope(
        6,
        10,
        at=NOON - DAY,
        ReviewRating=1,
        Status=3,
        Promotion={"ID": 4, "Name": "Edited"},
    ),
    make_envelope(7, 11, at=datetime(2019, 6, 5), restaurant=7, customer=8),
    make_envelope(
        8, 12, Restaurant={"ID": 1, "Name": "Renamed"}, ReviewMessage="x" * 1001
    ),
    make_response(9, 13, "made-up broken body"),
]


def apply_batch(warehouse: Warehouse) -> None:
    parsed_df = parse_envelopes(make_df(warehouse.spark, ENVELOPES, BATCH).coalesce(1))
    star.load_envelopes(warehouse, materialize(parsed_df), NOW)


def assert_same_tables(actual: Warehouse, expected: Warehouse) -> None:
    pairs = [(actual.read(table), expected.read(table)) for table in ALL_TABLES]
    run_concurrently(
        actual.spark, *[partial(assert_same_rows, *pair) for pair in pairs]
    )


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("stored")))
    payment_fields = {"payment_method_id": 1, "payment_method_type": 4, "amount": 10}
    store(warehouse, RESTAURANTS, [(1, "Old name"), (2, "Restaurant 2")])
    store(
        warehouse,
        CUSTOMERS,
        [(customer_id, 1, "Old name") for customer_id in (1, 2, 3)],
    )
    store(warehouse, ORDERS, STORED_ORDERS)
    store(
        warehouse,
        PAYMENTS,
        [
            {"payment_id": row["order_id"], **row, **payment_fields}
            for row in STORED_ORDERS
        ],
    )
    return warehouse


@pytest.fixture(scope="module")
def loaded(stored, tmp_path_factory) -> Warehouse:
    warehouse = stored.branch(str(tmp_path_factory.mktemp("loaded")))
    star.load_star_schema(warehouse, NOW)
    return warehouse


@pytest.fixture(scope="module")
def updated(loaded, tmp_path_factory) -> Warehouse:
    warehouse = loaded.branch(str(tmp_path_factory.mktemp("updated")))
    apply_batch(warehouse)
    return warehouse


def test_invalid_orders_and_payments_are_rejected(loaded):
    assert values(loaded.read(REJECTED_ORDERS), "order_id", "reason") == [
        (5, "unknown_restaurant"),
        (6, "unknown_customer"),
        (7, "missing_value"),
        (8, "no_date"),
    ]
    orphan_payments = [(payment_id, "no_order_fact") for payment_id in (5, 6, 7, 8)]
    assert (
        values(loaded.read(REJECTED_PAYMENTS), "payment_id", "reason")
        == orphan_payments
    )


def test_rejected_rows_load_when_missing_data_arrives(updated):
    loaded_ids = [(order_id,) for order_id in (1, 2, 3, 4, 5, 6, 7, 10, 11)]
    assert values(updated.read(FACT_ORDERS), "order_id") == loaded_ids
    assert values(updated.read(FACT_PAYMENTS), "payment_id") == loaded_ids
    assert values(updated.read(REJECTED_ORDERS), "order_id", "reason") == [
        (8, "no_date"),
        (12, "review_too_long"),
    ]
    assert values(updated.read(REJECTED_PAYMENTS), "payment_id") == [(8,), (12,)]
    assert values(updated.read(REJECTED_ENVELOPES), "body") == [
        ("made-up broken body",)
    ]


def test_facts_and_promotions_keep_first_valid_version(updated):
    facts = updated.read(FACT_ORDERS).filter("order_id IN (2, 10)")
    assert values(facts, "order_id", "order_status", "total") == [
        (2, 4, 10),
        (10, 2, 10),
    ]
    orders = updated.read(ORDERS).filter("order_id IN (2, 10)")
    assert values(orders, "order_id", "status", "total") == [(2, 4, 99), (10, 3, 10)]
    assert values(updated.read(DIM_PROMOTION), "promotion_name") == [("First",)]


def test_dimension_surrogate_keys_are_stable(updated):
    assert values(
        updated.read(DIM_RESTAURANT),
        "restaurant_id",
        "restaurant_key",
        "restaurant_name",
    ) == [
        (1, 1, "Renamed"),
        (2, 2, "Restaurant 2"),
        (7, 3, "Restaurant 7"),
    ]
    assert values(updated.read(DIM_CUSTOMER), "customer_id", "customer_key") == [
        (1, 1),
        (2, 2),
        (3, 3),
        (8, 4),
    ]


def test_full_load_and_catch_up_are_noops_after_incremental_load(updated, tmp_path):
    reloaded = updated.branch(str(tmp_path))
    star.load_star_schema(reloaded, NOW)
    assert_same_tables(updated, reloaded)
    assert find_pending_work(
        filter_sales(updated.read(ORDERS)), updated.read(LEDGER), METRIC_TYPES
    ).isEmpty()


def test_incremental_load_is_idempotent(updated, tmp_path):
    replayed = updated.branch(str(tmp_path))
    apply_batch(replayed)
    assert_same_tables(replayed, updated)


def test_integrity_check_reports_only_orphaned_foreign_keys(updated, tmp_path):
    corrupted = updated.branch(str(tmp_path))
    corrupted.delete(DIM_PROMOTION, corrupted.read(DIM_PROMOTION))
    violations = star.check_star_integrity(corrupted).filter("violations > 0")
    assert values(violations) == [("fact_orders_promotion_key", 1, 1)]


def test_incremental_load_gives_same_result_without_prior_full_load(
    stored, updated, tmp_path
):
    """Orders 2 and 10 have multiple versions; the fact tables must keep the first valid one."""
    warehouse = stored.branch(str(tmp_path))
    apply_batch(warehouse)
    assert_same_tables(warehouse, updated)


def test_incremental_load_gives_same_result_with_key_prefiltering(
    loaded, updated, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillhouse.sources.keys.FEW_KEYS", 0)
    prefiltered = loaded.branch(str(tmp_path))
    with temporary_setting(loaded.spark, "spark.sql.autoBroadcastJoinThreshold", 1):
        apply_batch(prefiltered)
    # Ignore mark_id: it only has to be unique, and its value depends on the task that wrote it.
    pairs = [
        [warehouse.read(table).drop("mark_id") for warehouse in (prefiltered, updated)]
        for table in ALL_TABLES
    ]
    run_concurrently(
        loaded.spark, *[partial(assert_same_rows, *pair) for pair in pairs]
    )


def test_unresolved_metric_keys_are_tracked_until_dimension_rows_arrive(
    loaded, updated
):
    unresolved_customer_metrics, unresolved_restaurant_metrics = (
        UNRESOLVED_KEYS.values()
    )
    assert values(loaded.read(unresolved_customer_metrics), "order_id", "reason") == [
        (5, "unknown_restaurant"),
        (6, "unknown_customer"),
    ]
    assert values(loaded.read(unresolved_restaurant_metrics)) == [
        (7, NOON.date(), "unknown_restaurant")
    ]

    assert (
        updated.read(unresolved_customer_metrics).isEmpty()
        and updated.read(unresolved_restaurant_metrics).isEmpty()
    )
    resolved_df = updated.read(FACT_CUSTOMER_METRICS).filter("order_id IN (5, 6)")
    assert values(resolved_df, "order_id", "customer_key", "restaurant_key") == [
        (5, 3, 3),
        (6, 4, 2),
    ]


def test_integrity_report_counts_metric_rows_with_null_keys(spark, small_data):
    checks = star_integrity_report(spark, small_data).collect()
    expected = connect_duckdb(small_data).sql("""SELECT
            count(*) FILTER (c.customer_id IS NULL),
            count(*) FILTER (r.restaurant_id IS NULL),
            count(DISTINCT (o.restaurant_id, o.creation_date::DATE))
                FILTER (r.restaurant_id IS NULL)
        FROM restaurant_orders o
        LEFT JOIN restaurants r USING (restaurant_id)
        LEFT JOIN restaurant_customers c USING (customer_id)
        WHERE o.creation_date IS NOT NULL AND total IS NOT NULL""")
    check_names = [
        "fact_customer_metrics_customer_key_not_null",
        "fact_customer_metrics_restaurant_key_not_null",
        "fact_restaurant_metrics_restaurant_key_not_null",
    ]
    assert len(checks) == 35 and all(check.checked > 0 for check in checks)
    violations = {
        check.check_name: check.violations for check in checks if check.violations
    }
    assert violations == dict(zip(check_names, expected.fetchall()[0]))


def test_reconciliation_detects_orders_missing_from_sales_report(updated, tmp_path):
    def get_discrepancies(warehouse: Warehouse) -> list[tuple]:
        checks = reconcile_sales(
            monthly_sales(warehouse.read), star.control_totals(warehouse)
        )
        return values(checks.selectExpr("measure", "control - reported AS lost"))

    corrupted = updated.branch(str(tmp_path))
    corrupted.delete(
        DIM_CUSTOMER, corrupted.read(DIM_CUSTOMER).filter("customer_id = 2")
    )
    measures = ["orders", "payment_amount", "payments", "revenue"]
    assert get_discrepancies(updated) == [(measure, 0) for measure in measures]
    assert get_discrepancies(corrupted) == list(zip(measures, [1, 10, 1, 10]))


def test_catch_up_computes_only_metrics_missing_from_ledger(spark, loaded, tmp_path):
    warehouse = loaded.branch(str(tmp_path))
    store(
        warehouse,
        ORDERS,
        [order(3, NOON + 2 * DAY, "30.00"), order(4, NOON + 9 * DAY, "40.00")],
    )
    delete_ledger_entries(warehouse, make_df(spark, ORDERS, [order(3)] * 2))
    for expected_count in (1, 0):
        assert (
            metrics.catch_up_restaurant_metrics(warehouse, NOW).count()
            == expected_count
        )
        assert (
            metrics.catch_up_customer_metrics(warehouse, NOW).count() == expected_count
        )

    daily_metrics = warehouse.read(FACT_RESTAURANT_METRICS).filter("restaurant_id = 1")
    assert [
        revenue for _, revenue in values(daily_metrics, "day", "total_revenue")
    ] == [10, 10, 30, 10]
    customer_metrics = warehouse.read(FACT_CUSTOMER_METRICS).filter("customer_id = 1")
    assert values(customer_metrics, "order_id", "running_total_spend") == [
        (1, 10),
        (3, 40),
        (4, 30),
    ]
    mark_ids = values(warehouse.read(LEDGER), "mark_id")
    assert len(mark_ids) == len(set(mark_ids)) == 14


def test_customer_dimension_supports_scd2_history(loaded, tmp_path):
    warehouse = loaded.branch(str(tmp_path))
    store(warehouse, CUSTOMERS, [(1, 1, "New name")])
    for _ in range(2):
        dimensions.enable_customer_history(warehouse, NOW)
        dimensions.load_customers(warehouse, NOW + DAY)
    versions = warehouse.read(DIM_CUSTOMER).filter("customer_id = 1")
    columns = [
        "customer_key",
        "full_name",
        "expiration_date",
        "is_current",
        "lifetime_order_count",
    ]
    assert values(versions, *columns) == [
        (1, "Old name", NOW + DAY, False, 3),
        (4, "New name", None, True, 3),
    ]


@pytest.mark.parametrize(
    "options, ratings",
    [
        ({}, [0.0, 3.5]),
        ({"include_day": True}, [5.0, 8 / 3]),
        ({"whole_stars": True}, [0.0, 3.0]),
    ],
)
def test_cumulative_rating_includes_orders_at_start_of_day(spark, options, ratings):
    midnight = NOON + DAY / 2
    timestamps = {5: NOON, 2: midnight, 1: midnight + timedelta(microseconds=1)}
    orders = make_df(
        spark,
        ORDERS,
        [order(rating, ts, review_rating=rating) for rating, ts in timestamps.items()],
    )
    daily_metrics = with_cumulative_rating(
        compute_daily_metrics(filter_sales(orders)), **options
    )
    assert [
        rating for _, rating in values(daily_metrics, "day", "cumulative_avg_rating")
    ] == ratings
