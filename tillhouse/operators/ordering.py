"""Skew-resistant running sums, lag/lead and row numbering.

A window processes each group in one task, which fails when one restaurant or account holds a large
share of all rows. This module range-partitions rows into similarly sized blocks regardless of group
boundaries. Windows run within blocks, and one summary row carries state across each block boundary.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.session import shuffle_partitions
from tillhouse.sources.scratch import materialize

BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class Ordering:
    """Window operations grouped on ``by`` and sorted on ``order``, with no ties within a group.

    Call `split` first and pass its result, optionally filtered, to the other methods.
    """

    by: Sequence[str]
    order: Sequence[str]

    def split(self, df: DataFrame) -> DataFrame:
        """Add the block id. Range boundaries are sampled, so materialize to keep them stable."""
        partitioned = df.repartitionByRange(*self.by, *self.order)
        return materialize(partitioned.withColumn(BLOCK_COLUMN, F.spark_partition_id()))

    def running_sums(self, blocks: DataFrame, **exprs: Column) -> DataFrame:
        """Add a per-group running sum, including the current row, for each named expression."""
        block_totals = blocks.groupBy(*self.by, BLOCK_COLUMN).agg(
            *[F.sum(expr).alias(name) for name, expr in exprs.items()]
        )
        prior_blocks = self._across_blocks().rowsBetween(Window.unboundedPreceding, -1)
        carry = F.struct(
            *[F.sum(name).over(prior_blocks).alias(name) for name in exprs]
        )
        window = self._within_block().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        zero = F.lit(0)
        sums = {
            name: F.sum(F.coalesce(expr, zero)).over(window)
            + F.coalesce(f"_carry.{name}", zero)
            for name, expr in exprs.items()
        }
        return (
            self._with_carry(blocks, block_totals, carry, F.lag)
            .withColumns(sums)
            .drop("_carry")
        )

    def previous(self, blocks: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add ``output_col`` as the per-group lag of ``column``, which must not contain nulls."""
        return self._neighbour(blocks, column, output_col, F.lag, F.max_by)

    def following(self, blocks: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add ``output_col`` as the per-group lead of ``column``, which must not contain nulls."""
        return self._neighbour(blocks, column, output_col, F.lead, F.min_by)

    def _neighbour(
        self,
        blocks: DataFrame,
        column: str,
        output_col: str,
        shift_fn: Callable,
        agg_fn: Callable,
    ) -> DataFrame:
        boundaries = blocks.groupBy(*self.by, BLOCK_COLUMN).agg(
            agg_fn(column, F.struct(*self.order)).alias(column)
        )
        df = self._with_carry(
            blocks, boundaries, shift_fn(column).over(self._across_blocks()), shift_fn
        )
        adjacent_value = F.coalesce(
            shift_fn(column).over(self._within_block()), "_carry"
        )
        return df.withColumn(output_col, adjacent_value).drop("_carry")

    def _with_carry(
        self, blocks: DataFrame, summaries: DataFrame, carry: Column, shift_fn: Callable
    ) -> DataFrame:
        """Join ``carry`` as ``_carry`` to the rows of groups that cross a block boundary."""
        spans_blocks = shift_fn(BLOCK_COLUMN).over(self._across_blocks()).isNotNull()
        carries = summaries.select(
            *self.by, BLOCK_COLUMN, carry.alias("_carry"), spans_blocks.alias("_cut")
        )
        # Each boundary splits at most one group, so this has fewer rows than shuffle partitions.
        boundary_carries = F.broadcast(carries.filter("_cut").drop("_cut"))
        partitioned = blocks.repartitionById(
            shuffle_partitions(blocks.sparkSession), BLOCK_COLUMN
        )
        return partitioned.join(boundary_carries, [*self.by, BLOCK_COLUMN], "left")

    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(*self.by, BLOCK_COLUMN).orderBy(*self.order)

    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.by).orderBy(BLOCK_COLUMN)


def with_surrogate_keys(
    df: DataFrame, key_col: str, order: Sequence[str], start_after: DataFrame | int
) -> DataFrame:
    """Add consecutive surrogate keys as ``key_col``, assigned by ``order``.

    Keys continue from ``start_after``: a number, or a table whose maximum ``key_col`` is used.
    Each task numbers one sorted range partition, offset by the row count of earlier partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                BLOCK_COLUMN: F.spark_partition_id(),
                key_col: F.monotonically_increasing_id(),
            }
        )
    )
    sizes = partitioned.groupBy(BLOCK_COLUMN).agg(
        F.count("*").alias("size"), F.max(key_col).alias("last_id")
    )
    # There is one row per shuffle partition, so this global window and the broadcast stay small.
    last_row_number = F.sum("size").over(Window.orderBy(BLOCK_COLUMN))
    if isinstance(start_after, DataFrame):
        start_after = start_after.agg(F.coalesce(F.max(key_col), F.lit(0))).scalar()
    offsets = sizes.select(
        BLOCK_COLUMN, (last_row_number - F.col("last_id")).alias("_shift")
    )
    return (
        partitioned.join(F.broadcast(offsets), BLOCK_COLUMN)
        .withColumn(key_col, F.col(key_col) + F.col("_shift") + start_after)
        .drop(BLOCK_COLUMN, "_shift")
    )


def count_rows_below(
    df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's distinct values with ``below``, the count of rows with a smaller value.

    This gives exact ranks and quantiles. Ties are aggregated first, so common values cause no skew.
    """
    ordering = Ordering(by, [value_col])
    counts = ordering.split(df.groupBy(*by, value_col).agg(F.count("*").alias("rows")))
    cumulative_counts = ordering.running_sums(counts, through=F.col("rows"))
    return cumulative_counts.selectExpr(*by, value_col, "through - rows AS below")
