"""Lookup joins that handle skewed join keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which
excludes the common case of joining rows to their own per-key aggregates. This module detects and
salts hot keys instead. Null keys, such as "no promotion", are salted like any other value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import fits_broadcast, shuffle_partitions

SAMPLED_SHARE = 0.01
# Each salt bucket holds at most 1 / SPLITS_PER_PARTITION of an average partition's rows. This
# limits hot keys and replicated lookup rows to a few per partition.
SPLITS_PER_PARTITION = 4
# Keys with fewer rows fit in one task and cannot be distinguished from sampling noise.
HOT_KEY_ROWS = 1_000

JoinKey = str | Sequence[str]


class HotKeySample:
    """Hot values of one or more join keys of a table, sampled lazily in a single job."""

    def __init__(self, rows: DataFrame, *keys: JoinKey):
        self.rows = rows
        self._keys = [_as_column_list(key) for key in keys]

    def salts(self, key: JoinKey) -> Column | None:
        """Return the number of salt buckets for each value of ``key``, or None if none is hot."""
        salt_groups = self._frequent.get(self._keys.index(_as_column_list(key)))
        if not salt_groups:
            return None
        key_hash = (
            f"xxhash64({', '.join(f'`{name}`' for name in _as_column_list(key))})"
        )
        cases = [
            f"WHEN {key_hash} IN ({hashes}) THEN {num_salts}"
            for num_salts, hashes in salt_groups
        ]
        return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")

    @cached_property
    def _frequent(self) -> dict[int, list[tuple[int, str]]]:
        """Map each key index to (salt count, hot value hashes) pairs. Counts are powers of two."""
        key_hashes = F.posexplode(F.array(*[F.xxhash64(*key) for key in self._keys]))
        sample = self.rows.sample(SAMPLED_SHARE, seed=0).select(
            key_hashes.alias("key", "value")
        )
        counts = sample.groupBy("key", "value").count()
        total_splits = (
            SPLITS_PER_PARTITION
            * shuffle_partitions(sample.sparkSession)
            * len(self._keys)
        )
        salts_needed = (
            F.col("count") * total_splits / counts.agg(F.sum("count")).scalar()
        )
        salt_groups = (
            counts.filter(
                (salts_needed > 1) & (F.col("count") >= HOT_KEY_ROWS * SAMPLED_SHARE)
            )
            .groupBy(
                "key", F.pow(2, F.ceil(F.log2(salts_needed))).cast("int").alias("salts")
            )
            .agg(F.array_join(F.collect_list(F.concat("value", F.lit("L"))), ", "))
        )
        groups_by_key: dict[int, list[tuple[int, str]]] = {}
        for key, num_salts, hashes in salt_groups.collect():
            groups_by_key.setdefault(key, []).append((num_salts, hashes))
        return groups_by_key


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: JoinKey,
    row_id: JoinKey,
    how: str = "left",
    like: DataFrame | HotKeySample | None = None,
    broadcast: bool = True,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` (left, inner, semi or anti), salting hot keys to avoid skew.

    If either side is small enough to broadcast, this is a plain join. Otherwise each hot key is
    salted by ``row_id``, with more buckets for more frequent keys, and its ``lookup_df`` row is
    replicated to every bucket. Hot keys are detected by sampling ``rows``, or ``like``, which has
    the same keys and is cheaper to read. Multiple lookups can share a `HotKeySample`. Sampling
    affects only partitioning, never the result.

    Disable ``broadcast`` when ``lookup_df`` has about as many rows as ``rows``: broadcasting would
    save little and send all of them through the driver.
    """
    key = _as_column_list(key)
    sample = (
        like
        if isinstance(like, HotKeySample)
        else HotKeySample(rows if like is None else like, key)
    )
    is_small = fits_broadcast(sample.rows) or (broadcast and fits_broadcast(lookup_df))
    num_salts = None if is_small else sample.salts(key)
    if not broadcast:
        rows = rows.hint("merge")
    if num_salts is None:
        return _join(rows, lookup_df, key, how, nulls_match)
    salted = rows.withColumn(
        "_salt", F.pmod(F.hash(*_as_column_list(row_id)), num_salts)
    )
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return _join(salted, replicated, [*key, "_salt"], how, nulls_match).drop("_salt")


def lookup_each(
    rows: DataFrame, lookup_tables: Mapping[str, DataFrame], row_id: JoinKey
) -> DataFrame:
    """Left join each key column to its own table using `lookup`, shuffling ``rows`` at most once.

    Tables too large to broadcast are first joined to the distinct combinations of their keys,
    which are narrow and never outnumber ``rows``. The result is joined back in a single join.
    """
    like = HotKeySample(rows, *lookup_tables)
    shuffle_keys = [
        key for key, table in lookup_tables.items() if not fits_broadcast(table)
    ]
    if len(shuffle_keys) > 1 and not fits_broadcast(rows):
        like = HotKeySample(rows, *lookup_tables, shuffle_keys)
        combined = rows.select(shuffle_keys).distinct()
        for key in shuffle_keys:
            combined = lookup(
                combined, lookup_tables[key], key, shuffle_keys, like=like
            )
        rows = lookup(
            rows,
            combined,
            shuffle_keys,
            row_id,
            like=like,
            broadcast=False,
            nulls_match=True,
        )
        lookup_tables = {
            key: table
            for key, table in lookup_tables.items()
            if key not in shuffle_keys
        }
    for key, table in lookup_tables.items():
        rows = lookup(rows, table, key, row_id, like=like)
    return rows


def has_hot_keys(rows: DataFrame, key: JoinKey) -> bool:
    """Return whether any value of ``key`` has too many rows for a single task."""
    return hot_key_test(rows, key) is not None


def hot_key_test(rows: DataFrame, key: JoinKey) -> Column | None:
    """Return a never-null predicate that matches only hot keys, or None if there are none."""
    num_salts = None if fits_broadcast(rows) else HotKeySample(rows, key).salts(key)
    return None if num_salts is None else num_salts > 1


def _join(
    rows: DataFrame, lookup_df: DataFrame, key: list[str], how: str, nulls_match: bool
) -> DataFrame:
    if not nulls_match:
        return rows.join(lookup_df, key, how)
    aliases = {name: f"_known_{name}" for name in key}
    conditions = [
        F.col(left).eqNullSafe(F.col(right)) for left, right in aliases.items()
    ]
    return rows.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _as_column_list(columns: JoinKey) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)
