"""Test the physical plan properties that jobs rely on to scale to large inputs."""

from __future__ import annotations

import re

import pytest

from tillhouse.queries.catalogue import all_queries


@pytest.fixture
def plan_of(spark, tiny_data, capsys):
    def explain_query(name: str) -> str:
        all_queries()[name](spark, tiny_data).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "name",
    [
        "bank_holidays",
        "holiday_uplift",
        "orders_customer_as_of",
        "promotion_repeat_rate",
        "surrogate_key_assignment",
        "early_stop_scan",
    ],
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|Python", plan_of(name))


def test_json_body_is_parsed_once_with_pruned_schema(plan_of):
    plan = plan_of("stale_order_facts")
    assert plan.count("from_json(StructField(parts") == 1
    assert "ReviewRating" in plan and "Payments" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("outstanding_balances")
    assert "GreaterThan(total_balance,0.00)" in plan
    assert "review_message" not in plan


def test_top_customers_applies_partial_window_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("top_customers"))


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("delivery_vs_pickup", 1),
        ("restaurant_rolling_revenue", 2),
        ("restaurant_days_dense", 2),
    ],
)
def test_plan_has_no_redundant_shuffles(plan_of, name, shuffles):
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan_of(name), re.MULTILINE)) == shuffles
    )
