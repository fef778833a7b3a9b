"""Deduplicate rows by key.

These functions use aggregations instead of windows. Partial aggregation runs before the shuffle,
so each task emits at most one row per key, however many versions that key has.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key when sorted by ``order``."""
    return _deduplicate_by_key(df, key, order, F.max_by)


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key when sorted by ``order``."""
    return _deduplicate_by_key(df, key, order, F.min_by)


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key]
    selected_row = agg_fn(F.struct(*value_cols), F.struct(*order)).alias("_chosen")
    return df.groupBy(*key).agg(selected_row).select(*key, "_chosen.*")
