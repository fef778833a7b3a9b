"""Keyed Parquet tables with atomic multi-table transactions.

A table is a list of sorted, size-limited Parquet files. Each write adds files in a new directory.
Updates are copy-on-write and rewrite only the affected files. A versioned manifest lists the
files of every table, and changes become visible only when the next manifest is published, so a
job that fails before committing leaves all tables unchanged. No file is overwritten or deleted.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import fits_broadcast, shuffle_partitions
from tillhouse.sources.files import SharedPath
from tillhouse.sources.keys import KeySet, as_key_set
from tillhouse.sources.scratch import COMPRESSION_OPTIONS, materialize
from tillhouse.tables import Table

# Fewer files make a table faster to open, while smaller files are cheaper to rewrite. To balance
# the two, rows per file scale with the session's shuffle partition count, within fixed bounds.
_FILE_ROWS_PER_PARTITION = 2**10
_ROWS_PER_FILE_RANGE = range(2**14, 2**22)
_ROW_GROUPS_PER_FILE = 8
# Maximum file count for running a small key lookup in one task, which avoids downstream shuffles.
_FILES_PER_LOOKUP = 16
# Up to this size, rewriting a single-file table is faster than checking it for matching keys.
_FULL_SCAN_MAX_BYTES = 2**21

_MANAGED_FOLDER = "files=sorted"

_in_transaction: ContextVar[tuple[Warehouse, ...]] = ContextVar(
    "in_transaction", default=()
)


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits first. This job's changes were not published; retry it."""


class Warehouse:
    """The tables under ``root``, as of the latest commit plus this instance's own writes."""

    def __init__(self, spark: SparkSession, root: str, file_rows: int | None = None):
        self.spark = spark
        self.root = SharedPath(spark, root).absolute()
        target_file_rows = _FILE_ROWS_PER_PARTITION * shuffle_partitions(spark)
        self._file_rows = file_rows or min(
            max(target_file_rows, _ROWS_PER_FILE_RANGE.start), _ROWS_PER_FILE_RANGE.stop
        )
        self._version = 0
        self._tables: dict[str, list[str]] = {}
        self._turn = Lock()
        self.refresh()

    def refresh(self) -> None:
        """Load the latest manifest to pick up commits from other jobs."""
        # Versions are contiguous, so exponential search finds the latest without listing manifests.
        version, step = self._version, 1
        while step:
            if self._manifest(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._version:
            self._version, self._tables = version, json.loads(
                self._manifest(version).read_text()
            )

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all writes in the block atomically on exit.

        Nested blocks and `run_concurrently` steps join the outer transaction. Other threads wait.
        """
        if self in _in_transaction.get():
            yield
            return
        with self._turn:
            self.refresh()
            snapshot = dict(self._tables)
            token = _in_transaction.set((*_in_transaction.get(), self))
            try:
                yield
                if self._tables != snapshot:
                    self._commit()
            except BaseException:
                self._tables = snapshot
                raise
            finally:
                _in_transaction.reset(token)

    def exists(self) -> bool:
        """Return whether the warehouse has at least one commit."""
        return self._version > 0

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def holds_data(self, table: Table) -> bool:
        return bool(self._paths(table))

    def read(
        self, table: Table, filter_keys: KeySet | DataFrame | None = None
    ) -> DataFrame:
        """Read a table, optionally filtered to rows that match ``filter_keys`` on all its columns.

        The result is a snapshot unaffected by later writes. A missing table is read as empty.
        """
        rows = self._scan(table, self._paths(table))
        if filter_keys is None or not self.holds_data(table):
            return rows
        keys = as_key_set(filter_keys)
        matched_rows = keys.matching(rows, table.key)
        return self._gathered(table, matched_rows) if keys.are_few else matched_rows

    def greatest(self, table: Table, column: str) -> int:
        """Return the maximum of a column that increases across writes, or 0 for an empty table."""

        def get_max(rows: DataFrame, default: int) -> int:
            ((max_value,),) = self._gathered(table, rows).agg(F.max(column)).collect()
            return default if max_value is None else max_value

        if not self.holds_data(table):
            return 0
        # Take a lower bound from the newest file so Parquet statistics can skip the other files.
        lower_bound = get_max(self._scan(table, self._paths(table)[-1:]), 0)
        return get_max(
            self.read(table).filter(F.col(column) > lower_bound), lower_bound
        )

    def create(self, *tables: Table) -> None:
        """Create an empty table for each of ``tables`` that does not already exist."""
        with self.transaction():
            for table in tables:
                self._tables.setdefault(table.name, [])

    def adopt(self, table: Table, path: str) -> None:
        """Register external Parquet files as a table. They are read in place and never modified."""
        with self.transaction():
            if self.holds_data(table):
                raise ValueError(f"{table.name} already holds data")
            self._tables[table.name] = [SharedPath(self.spark, path).absolute()]

    def is_adopted(self, table: Table) -> bool:
        """Return whether the table still uses external files, which lookups must scan in full."""
        return not all(map(_is_managed_path, self._paths(table)))

    def branch(self, root: str) -> Warehouse:
        """Create a shallow clone at ``root`` by copying the manifest, for trial runs of jobs."""
        branch = Warehouse(self.spark, root, self._file_rows)
        with branch.transaction():
            if branch.exists():
                raise ValueError(f"{root} already holds a warehouse")
            branch._tables = dict(self._tables)
        return branch

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows without a shuffle and return them. Keys must be unique and new to the table."""
        return self._write(table, rows, replacing=())

    def absent(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table."""
        return rows.join(self.read(table, rows.select(table.key)), table.key, "anti")

    def insert_absent(self, table: Table, rows: DataFrame) -> DataFrame:
        """Insert rows whose key is not in the table (first write wins). Expects one row per key."""
        with self.transaction():
            return self.append(table, self.absent(table, rows))

    def upsert(
        self, table: Table, rows: DataFrame, delete: DataFrame | None = None
    ) -> DataFrame:
        """Upsert rows (last write wins) and return them as written. Expects one row per key.

        ``delete`` contains additional keys whose rows are deleted in the same operation.
        """
        with self.transaction():
            if not self.holds_data(table):
                self.replace(table, rows)
                return self.read(table)
            rows = materialize(table.conform(rows), packed=True)
            keys = rows.select(table.key)
            if delete is not None:
                keys = materialize(keys.union(delete.select(table.key)))
            self.rewrite(table, keys, rows)
        return rows

    def delete(self, table: Table, keys: DataFrame) -> None:
        self.rewrite(table, keys.select(table.key), table.empty(self.spark))

    def rewrite(self, table: Table, keys: KeySet | DataFrame, rows: DataFrame) -> None:
        """Replace all rows that match ``keys`` with ``rows``. The keys may use any table columns."""
        keys = as_key_set(keys)
        with self.transaction():
            if keys.is_empty:
                return self.create(table)
            affected_paths = self._paths_holding(table, keys)
            retained_rows = keys.others(self._scan(table, affected_paths), table.key)
            merged = retained_rows.union(table.conform(rows))
            is_small_update = keys.are_few and set(table.key) <= set(keys.columns)
            if (
                is_small_update
                and len(affected_paths) <= 1
                and all(map(_is_managed_path, affected_paths))
            ):
                self._write(table, merged.coalesce(1), affected_paths)
            elif keys.are_many and not fits_broadcast(merged):
                # A batch this large affects most files, so avoid shuffling their unchanged rows.
                self._write(table, merged, affected_paths)
            else:
                self._write(
                    table, _partition_by_key_range(table, merged), affected_paths
                )

    def replace(self, table: Table, rows: DataFrame, in_ranges: bool = True) -> None:
        """Overwrite the table with ``rows``, range-partitioned by key if ``in_ranges`` is set."""
        with self.transaction():
            output_rows = _partition_by_key_range(table, rows) if in_ranges else rows
            self._write(table, output_rows, replacing=self._paths(table))

    def compact(self, table: Table) -> None:
        """Compact the table into one directory of full-size files, range-partitioned by key."""
        with self.transaction():
            if self.holds_data(table):
                self.replace(table, self.read(table))

    def locations(self) -> dict[str, list[str]]:
        """Return each table's file paths, which any Parquet reader can read directly."""
        return {name: list(paths) for name, paths in self._tables.items()}

    def unused_files(self) -> list[str]:
        """List files that no table references. They can be deleted while no load is running."""
        referenced_paths = {path for paths in self._tables.values() for path in paths}
        all_paths = SharedPath(self.spark, f"{self.root}/tables").files_below(
            ".parquet"
        )
        return [path for path in all_paths if path not in referenced_paths]

    def _paths(self, table: Table) -> list[str]:
        return self._tables.get(table.name, [])

    def _manifest(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/commits/{version:010d}.json")

    def _commit(self) -> None:
        try:
            self._manifest(self._version + 1).publish_text(
                json.dumps(self._tables, indent=1)
            )
        except FileExistsError as conflict:
            raise ConcurrentWriteError(
                f"another job has written to {self.root}"
            ) from conflict
        self._version += 1

    def _scan(self, table: Table, paths: Collection[str]) -> DataFrame:
        if not paths:
            return table.empty(self.spark)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def _gathered(self, table: Table, rows: DataFrame) -> DataFrame:
        """Coalesce a selective scan to one partition if the table has few files, all managed."""
        use_single_task = len(
            self._paths(table)
        ) <= _FILES_PER_LOOKUP and not self.is_adopted(table)
        return rows.coalesce(1) if use_single_task else rows

    def _paths_holding(self, table: Table, keys: KeySet) -> list[str]:
        """Find files with matching rows. An external path counts as one file and always matches."""
        managed_paths = [path for path in self._paths(table) if _is_managed_path(path)]
        if (
            len(managed_paths) == 1
            and SharedPath(self.spark, managed_paths[0]).size() <= _FULL_SCAN_MAX_BYTES
        ):
            return self._paths(table)
        file_names = set()
        if managed_paths:
            rows = self._scan(table, managed_paths).withColumn(
                "_file", F.col("_metadata.file_name")
            )
            matches = keys.matching(rows, table.key).select("_file")
            is_bounded = keys.are_few and set(table.key) <= set(keys.columns)
            file_names = set(
                (matches if is_bounded else matches.distinct())
                .toArrow()["_file"]
                .to_pylist()
            )
        return [
            p
            for p in self._paths(table)
            if not _is_managed_path(p) or p.rpartition("/")[2] in file_names
        ]

    def _write(
        self, table: Table, rows: DataFrame, replacing: Collection[str]
    ) -> DataFrame:
        """Write sorted Parquet files with statistics and Bloom filters for data skipping."""
        rows_per_group = max(self._file_rows // _ROW_GROUPS_PER_FILE, 1)
        options = {
            **COMPRESSION_OPTIONS,
            "maxRecordsPerFile": self._file_rows,
            "parquet.block.row.count.limit": rows_per_group,
        }
        for column in (*table.key, *table.lookups):
            options[f"parquet.bloom.filter.expected.ndv#{column}"] = rows_per_group
        # Partition by a constant column so that an empty DataFrame produces no data file.
        partition_column, partition_value = _MANAGED_FOLDER.split("=")
        sorted_rows = (
            table.conform(rows)
            .withColumn(partition_column, F.lit(partition_value))
            .sortWithinPartitions(partition_column, *table.lookups, *table.key)
        )
        with self.transaction():
            output_dir = f"{self.root}/tables/{table.name}/{self._version + 1:010d}-{uuid4().hex}"
            sorted_rows.write.options(**options).partitionBy(partition_column).parquet(
                output_dir
            )
            new_paths = SharedPath(self.spark, output_dir).files_below(".parquet")
            replaced_paths = {*replacing}
            retained_paths = [
                path for path in self._paths(table) if path not in replaced_paths
            ]
            self._tables[table.name] = retained_paths + new_paths
        return self._scan(table, new_paths)


def _partition_by_key_range(table: Table, rows: DataFrame) -> DataFrame:
    """Range-partition by the reversed key. Its last column tracks time, so recent rows share files."""
    return table.conform(rows).repartitionByRange(*reversed(table.key))


def _is_managed_path(path: str) -> bool:
    return path.rpartition("/")[0].endswith(_MANAGED_FOLDER)
