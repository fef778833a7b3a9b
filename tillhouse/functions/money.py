"""Aggregation and division of monetary amounts.

Amounts are summed as whole pence stored in doubles. This is exact up to tens of trillions of
pounds, so sums do not depend on row order. Doubles are cheaper to shuffle than wide decimals
and avoid integer overflow.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.times import as_column


def to_pence(amount: Column | str) -> Column:
    return F.rint(as_column(amount).cast("double") * 100)


def to_pounds(pence: Column | str) -> Column:
    """Convert pence to pounds, treating null as 0."""
    return F.coalesce(pence, F.lit(0)) / 100


def sum_money(amount: Column | str, where: Column | None = None) -> Column:
    """Sum amounts, optionally filtered by ``where``; return 0 for empty or all-null input."""
    return sum_or_zero(to_pence(amount), where) / 100


def sum_money_over(amount: Column | str, window: WindowSpec) -> Column:
    return to_pounds(F.sum(to_pence(amount)).over(window))


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum whole numbers, optionally filtered by ``where``; return 0 for empty or all-null input."""
    filtered = value if where is None else F.when(where, as_column(value))
    return F.coalesce(F.sum(filtered), F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding; return null if the denominator is null or 0."""
    return F.try_divide(numerator, denominator)


def rounded_mean(total: Column | str, count: Column | str) -> Column:
    """Round ``total / count`` to two decimals, half away from zero; return 0 if ``count`` is 0.

    Ordinary division has limited precision and would cause double rounding, so this uses
    integer division on hundredths instead.
    """
    total, count = as_column(total), as_column(count)
    sign = F.when(total < 0, -1).otherwise(1)
    total_hundredths = (F.abs(total) * 100 + F.lit(Decimal("0.5"))).cast("bigint")
    mean_hundredths = F.call_function(
        "div", total_hundredths + F.shiftright(count, 1), count
    )
    return F.when(count > 0, sign * mean_hundredths).otherwise(0) * F.lit(
        Decimal("0.01")
    )
