"""Partition pairwise comparisons within arbitrarily large groups into bounded-size tiles.

A group that exceeds the block weight is split into blocks. A tile is a pair of blocks compared in
one task. Members with the same ``label`` are already known to be in the same cluster. Members with
the group's dominant (highest-weight) label are never compared with each other, so a large group of
duplicates takes linear time, and a group with a single label is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup

TILE_KEY = ["group", "left", "right"]


def replicate_to_tiles(
    members: DataFrame, block_weight: int, first_block_only: bool = False
) -> DataFrame:
    """Replicate each member row once per tile it belongs to.

    ``members`` has ``group``, ``id``, ``label`` and ``weight`` columns. The result adds the
    member's ``block``, the tile's ``left`` and ``right`` blocks, and a ``crowded`` flag for groups
    with multiple blocks. With ``first_block_only``, blocks are compared only with the first block,
    which is a random sample.
    """
    label_weights = members.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    group_stats = label_weights.groupBy("group").agg(
        F.sum("weight").alias("total"),
        F.max(F.struct("weight", "label")).alias("heaviest"),
    )
    multi_label_groups = group_stats.filter(F.col("total") > F.col("heaviest.weight"))
    members_with_stats = lookup(members, multi_label_groups, "group", "id", "inner")

    def count_blocks(weight: Column, default: int) -> Column:
        return (
            F.when(is_oversized, F.ceil(weight / block_weight))
            .otherwise(default)
            .cast("int")
        )

    is_oversized = F.col("total") > block_weight
    other_blocks = count_blocks(F.col("total") - F.col("heaviest.weight"), 1)
    dominant_blocks = count_blocks(F.col("heaviest.weight"), 0)
    in_dominant_block = is_oversized & (F.col("label") == F.col("heaviest.label"))
    block = F.when(
        in_dominant_block, other_blocks + F.pmod(F.hash("id"), dominant_blocks)
    ).otherwise(F.pmod(F.hash("id"), other_blocks))
    pivot_blocks = F.lit(1) if first_block_only else other_blocks
    num_tiles = F.when(
        F.col("block") < pivot_blocks, other_blocks + dominant_blocks
    ).otherwise(pivot_blocks)
    return (
        members_with_stats.withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .select(
            *members.columns,
            "block",
            F.least("block", "partner").alias("left"),
            F.greatest("block", "partner").alias("right"),
            is_oversized.alias("crowded"),
        )
    )
