"""Predicates and helpers for identifying sales, promoted orders and written reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.codes import MANUAL_DISCOUNT
from tillhouse.functions.times import truncate_to_day


def is_sale() -> Column:
    """Check whether an order counts in metrics: it has a date and total, regardless of status."""
    return F.expr("creation_date IS NOT NULL AND total IS NOT NULL")


def filter_sales(orders: DataFrame) -> DataFrame:
    """Filter orders to sales and add a ``day`` column."""
    return orders.filter(is_sale()).withColumn("day", truncate_to_day("creation_date"))


def order_sort_key() -> Column:
    """Return a key that sorts orders by creation time, breaking ties by order id."""
    return F.struct("creation_date", "order_id")


def has_promotion_id() -> Column:
    """Check whether ``promotion_id`` is non-null and is not the manual discount id."""
    return F.expr(f"coalesce(promotion_id <> {MANUAL_DISCOUNT}, false)")


def has_written_review() -> Column:
    """Check whether ``review_message`` contains a non-whitespace character."""
    return F.col("review_message").rlike(r"[^ \t\r\n]")
