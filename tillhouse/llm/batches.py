"""Helpers for running vectorized code in Spark tasks, in slices that bound worker memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import byte_lengths, list_lengths, lengths_to_offsets
from tillhouse.session import ship_library

# Kept small because intermediate arrays use about 20x the memory of the input text.
SLICE_BYTES = 2 * 2**20


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size is at most ``limit`` plus one row."""
    slice_ids = lengths_to_offsets(sizes + 1)[:-1] // limit
    slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(sizes)]))


def sliced_udf(
    spark: SparkSession, function: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``function`` on one slice of rows at a time.

    Slices are sized by the UDF's first argument, which must be a text or list column.
    """
    ship_library(spark)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slice_by_size(byte_sizes(columns[0])):
                yield function(*[column[row_slice] for column in columns])

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, result_type)


def iter_text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Yield the ``text`` column of each record batch in size-limited slices."""
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch["text"])):
            yield batch["text"][row_slice]


def get_column_array(table: pa.Table, name: str) -> pa.Array:
    return table[name].combine_chunks()


def count_text_bytes(df: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes, plus one byte per row."""
    size = F.zeroifnull(F.octet_length("text")).cast("long") + 1
    return df.agg(F.zeroifnull(F.sum(size))).first()[0]


def sanitize_utf8(column: str | Column) -> Column:
    """Make text safe to decode in Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def byte_sizes(column: pa.Array) -> np.ndarray:
    """Return the size in bytes of each row of a text or numeric list column."""
    if pa.types.is_list(column.type):
        return list_lengths(column) * column.type.value_type.byte_width
    return byte_lengths(column)
