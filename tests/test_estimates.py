"""Approximate aggregates stay within tolerance of the exact results."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tests.comparison import connect_duckdb
from tillhouse.queries.reports import (
    approx_active_customers,
    approx_order_value_percentiles,
)

ALL_RESTAURANTS = -1


def load_sales_by_scope(data_dir: str) -> pd.DataFrame:
    """Return each sale twice: under its restaurant ID and under ALL_RESTAURANTS."""
    query = f"""
        SELECT
            unnest([restaurant_id, {ALL_RESTAURANTS}]) AS restaurant_id,
            customer_id,
            total::DOUBLE AS total,
            creation_date::DATE AS day,
            date_trunc('month', creation_date) AS month_start
        FROM restaurant_orders
        WHERE creation_date IS NOT NULL AND total IS NOT NULL
    """
    return connect_duckdb(data_dir).sql(query).df()


def test_approx_active_customers_are_within_tolerance(spark, awkward_data):
    sales_by_scope = dict(
        list(load_sales_by_scope(awkward_data).groupby("restaurant_id"))
    )
    rows = (
        approx_active_customers(spark, awkward_data).fillna(ALL_RESTAURANTS).collect()
    )
    assert len(rows) == sum(sales.day.nunique() for sales in sales_by_scope.values())
    for row in rows:
        sales = sales_by_scope[row.restaurant_id]
        days_ago = (np.datetime64(row.day) - sales.day.values) // np.timedelta64(1, "D")
        assert row.orders == (days_ago == 0).sum()
        for window_days in (1, 7, 30):
            exact = len(
                set(
                    sales.customer_id.values[(days_ago >= 0) & (days_ago < window_days)]
                )
            )
            assert abs(row[f"customers_{window_days}d"] - exact) <= max(1, 0.03 * exact)


def test_approx_percentiles_are_observed_totals_within_rank_tolerance(
    spark, awkward_data
):
    groups = (
        load_sales_by_scope(awkward_data)
        .groupby(["restaurant_id", "month_start"])
        .total
    )
    rows = (
        approx_order_value_percentiles(spark, awkward_data)
        .fillna(ALL_RESTAURANTS)
        .collect()
    )
    assert len(rows) == len(groups)
    for row in rows:
        totals = groups.get_group(
            (row.restaurant_id, pd.Timestamp(row.month_start))
        ).values
        assert row.orders == len(totals)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in totals
            assert (totals <= estimate).sum() >= (quantile - 0.005) * len(totals) - 1
            assert (totals < estimate).sum() <= (quantile + 0.005) * len(totals) + 1
