"""Build filters from a batch's keys to enable Parquet data skipping."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.operators.key_screen import KeyBloomFilter
from tillhouse.operators.lookup import lookup
from tillhouse.session import broadcast_threshold, fits_broadcast
from tillhouse.sources.scratch import materialize

# Maximum number of keys to inline in an IN predicate. Larger sets use a range filter and a join.
FEW_KEYS = 500
# Estimated cost per key against the broadcast threshold: each key is a 16-byte row that passes
# through the driver for each of the dozen or more joins in a load.
_BROADCAST_BYTES_PER_KEY = 256


class KeySet:
    """A set of keys made up of all columns of ``rows``. Keys containing a null never match.

    The rows are inspected once, on first use, so they should be cheap to read. Reuse one instance
    for all reads and writes it filters. The key count affects the query plan but not the result.
    """

    def __init__(self, rows: DataFrame, parent: KeySet | None = None):
        self.columns = rows.columns
        self.rows = rows
        self._wider = parent
        self._looking = Lock()
        self._first_rows: list[dict[str, str | None]] | None = None
        self._built_screen: KeyBloomFilter | None = None

    def only(self, *columns: str) -> KeySet:
        """Return a key set with the distinct values of the given columns."""
        return KeySet(self.rows.select(*columns).distinct(), self)

    @property
    def are_few(self) -> bool:
        return len(self._look()) <= FEW_KEYS

    @property
    def are_many(self) -> bool:
        """Whether the key set is too large to broadcast and needs a Bloom filter instead."""
        threshold = broadcast_threshold(self.rows.sparkSession)
        return (
            not self.are_few
            and self._extent.keys * _BROADCAST_BYTES_PER_KEY > threshold
        )

    @property
    def is_empty(self) -> bool:
        return self.are_few and not self._literals()

    def matching(self, rows: DataFrame, row_id_columns: Sequence[str]) -> DataFrame:
        """Return rows that match a key. ``row_id_columns`` is used to distribute skewed keys."""
        if self.are_few:
            return rows.filter(self._is_listed())
        candidates = rows.filter(self._is_in_range)
        use_bloom_filter = self.are_many and not fits_broadcast(rows)
        if use_bloom_filter:
            candidates = self._screen().passed(candidates)
        if set(row_id_columns) <= set(self.columns) or fits_broadcast(rows):
            return self._joined(candidates, "semi")
        if use_bloom_filter:
            return self._without_strays(candidates, row_id_columns)
        matched_rows = lookup(
            candidates, self.rows, self.columns, row_id_columns, "semi", like=rows
        )
        return matched_rows.select(rows.columns)

    def others(self, rows: DataFrame, row_id_columns: Sequence[str]) -> DataFrame:
        """Return rows that do not match any key."""
        if self.are_few:
            return rows.filter(~self._is_listed().eqNullSafe(True))
        if self.are_many and not fits_broadcast(rows):
            bloom_filter = self._screen()
            return bloom_filter.stopped(rows).union(
                self._unmatched(bloom_filter.passed(rows), row_id_columns)
            )
        return self._unmatched(rows, row_id_columns)

    def _unmatched(self, rows: DataFrame, row_id_columns: Sequence[str]) -> DataFrame:
        if set(row_id_columns) <= set(self.columns):
            return self._joined(rows, "anti")
        return lookup(rows, self.rows, self.columns, row_id_columns, "anti").select(
            rows.columns
        )

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        keys = self.rows.hint("merge") if self.are_many else self.rows
        return rows.join(keys, self.columns, how).select(rows.columns)

    def _without_strays(
        self, candidates: DataFrame, row_id_columns: Sequence[str]
    ) -> DataFrame:
        """Remove Bloom filter false positives, shuffling only the key columns."""
        non_null_rows = candidates.filter(
            " AND ".join(f"{name} IS NOT NULL" for name in self.columns)
        )
        false_positives = self._joined(
            non_null_rows.select(self.columns).distinct(), "anti"
        )
        return KeySet(materialize(false_positives)).others(
            non_null_rows, row_id_columns
        )

    def _screen(self) -> KeyBloomFilter:
        with self._looking:
            if self._built_screen is None:
                self._built_screen = KeyBloomFilter(
                    self._with_repeats(), self._extent.keys
                )
            return self._built_screen

    def _with_repeats(self) -> DataFrame:
        """Return the keys without deduplicating them, which avoids a shuffle."""
        if self._wider is None:
            return self.rows
        return self._wider._with_repeats().select(self.columns)

    @cached_property
    def _extent(self) -> Row:
        leading_column = self.columns[0]
        key_count = F.approx_count_distinct(F.xxhash64(*self.columns)).alias("keys")
        bounds = F.min(leading_column).alias("least"), F.max(leading_column).alias(
            "greatest"
        )
        return self._with_repeats().agg(key_count, *bounds).collect()[0]

    @property
    def _is_in_range(self) -> Column:
        return F.col(self.columns[0]).between(self._extent.least, self._extent.greatest)

    def _look(self) -> list[dict[str, str | None]]:
        """Collect and cache up to ``FEW_KEYS + 1`` rows, with values cast to strings."""
        with self._looking:
            if (
                self._first_rows is None
                and self._wider is not None
                and self._wider.are_few
            ):
                self._first_rows = self._wider._look()
            elif self._first_rows is None:
                string_keys = self.rows.select(
                    [F.col(name).cast("string") for name in self.columns]
                )
                self._first_rows = string_keys.limit(FEW_KEYS + 1).toArrow().to_pylist()
            return self._first_rows

    def _literals(self) -> list[tuple[str, ...]]:
        def to_sql_literal(value: str, dtype: str) -> str:
            escaped = value.replace("\\", "\\\\").replace("'", "\\'")
            return f"CAST('{escaped}' AS {dtype})"

        dtypes = self.rows.dtypes
        non_null_rows = [
            row
            for row in self._look()
            if all(row[name] is not None for name, _ in dtypes)
        ]
        return sorted(
            {
                tuple(to_sql_literal(row[name], dtype) for name, dtype in dtypes)
                for row in non_null_rows
            }
        )

    def _is_listed(self) -> Column:
        """Build an IN predicate per column for pushdown, plus one on the full composite key."""
        literals = self._literals()
        conditions = [
            f"{name} IN ({', '.join(sorted(set(values)))})"
            for name, values in zip(self.columns, zip(*literals))
        ]
        if len(conditions) > 1:
            keys = [zip(values, self.columns) for values in literals]
            key_structs = [
                f"struct({', '.join(map(' AS '.join, key))})" for key in keys
            ]
            conditions.append(
                f"struct({', '.join(self.columns)}) IN ({', '.join(key_structs)})"
            )
        return F.expr(" AND ".join(conditions) or "false")


def as_key_set(keys: KeySet | DataFrame) -> KeySet:
    return keys if isinstance(keys, KeySet) else KeySet(keys)
