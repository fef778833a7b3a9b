"""A denormalized table with one row per order, for reporting tools that cannot join."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.codes import PAID
from tillhouse.functions.money import sum_money
from tillhouse.functions.orders import has_promotion_id, filter_sales
from tillhouse.functions.times import timestamp_literal, year_month
from tillhouse.operators.lookup import HotKeySample, lookup
from tillhouse.sources.keys import KeySet
from tillhouse.sources.scratch import materialize
from tillhouse.tables import (
    ADDRESSES,
    CUSTOMERS,
    ORDERS,
    PAYMENTS,
    PROMOTIONS,
    RESTAURANTS,
    Table,
)

_LOOKUP_KEYS = ["promotion_id", "address_id", "customer_id", "restaurant_id"]
_SALE_COLUMNS = ["order_id", *_LOOKUP_KEYS, "creation_date", "day", "total"]


def order_report(
    read_table: Callable[[Table], DataFrame], months: Collection[int] | None = None
) -> DataFrame:
    """Return each sale enriched with dimension names and payment totals.

    ``months`` (YYYYMM, e.g. 202501) filters the sales before any join or aggregation.
    """
    sales = filter_sales(read_table(ORDERS))
    payments = read_table(PAYMENTS)
    if months is not None:
        month_filter = reduce(or_, map(_is_placed_in_month, months), F.lit(False))
        sales = materialize(sales.filter(month_filter).select(_SALE_COLUMNS))
        payments = KeySet(sales.select("order_id")).matching(payments, PAYMENTS.key)
    payment_totals = payments.groupBy("order_id").agg(
        F.count("*").alias("payments"),
        sum_money("amount", where=F.col("status") == PAID).alias("paid_amount"),
    )
    restaurants = read_table(RESTAURANTS).selectExpr(
        "restaurant_id", "name AS restaurant_name"
    )
    customers = read_table(CUSTOMERS).selectExpr(
        "customer_id", "full_name AS customer_name"
    )
    towns = read_table(ADDRESSES).select("address_id", "city_town_name")
    promotions = (
        read_table(PROMOTIONS)
        .filter(has_promotion_id())
        .selectExpr("promotion_id", "name AS promotion_name")
    )
    key_sample = HotKeySample(sales, *_LOOKUP_KEYS)
    return (
        sales.join(payment_totals, "order_id", "left")
        .transform(lookup, promotions, "promotion_id", "order_id", like=key_sample)
        .transform(lookup, towns, "address_id", "order_id", like=key_sample)
        .transform(lookup, customers, "customer_id", "order_id", like=key_sample)
        .transform(lookup, restaurants, "restaurant_id", "order_id", like=key_sample)
        .select(
            "order_id",
            "restaurant_id",
            "customer_id",
            "creation_date",
            year_month("day").alias("year_month"),
            "total",
            "restaurant_name",
            "customer_name",
            "city_town_name",
            "promotion_name",
            "payments",
            "paid_amount",
        )
        .fillna(0, ["payments", "paid_amount"])
    )


def _is_placed_in_month(month: int) -> Column:
    year, month_of_year = divmod(month, 100)
    start = datetime(year, month_of_year, 1)
    end = datetime(year + month_of_year // 12, month_of_year % 12 + 1, 1)
    return (F.col("creation_date") >= timestamp_literal(start)) & (
        F.col("creation_date") < timestamp_literal(end)
    )
