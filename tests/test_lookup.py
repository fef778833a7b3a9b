"""A salted lookup matches a plain join and spreads hot keys across partitions."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tillhouse.operators.lookup import SPLITS_PER_PARTITION, HotKeySample, lookup
from tillhouse.session import temporary_setting

NUM_ROWS = 30_000


@pytest.fixture
def no_broadcasts(spark, many_partitions) -> Iterator[None]:
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield


@pytest.fixture
def rows(spark) -> DataFrame:
    """Skewed input: a third of the rows share one key, and another third have a null key."""
    return spark.range(NUM_ROWS).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def known(spark) -> DataFrame:
    return spark.range(1000).selectExpr("nullif(id, 0) AS key", "-id AS value")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salting_does_not_change_the_result(no_broadcasts, rows, known, how):
    lookup_df = known.union(known.filter("key = 7"))
    assert_same_rows(
        lookup(rows, lookup_df, "key", "id", how), rows.join(lookup_df, "key", how)
    )


def test_hot_and_null_keys_are_spread_across_partitions(no_broadcasts, rows, known):
    def get_max_partition_fraction(joined: DataFrame) -> float:
        partition_sizes = joined.groupBy(F.spark_partition_id()).count()
        return partition_sizes.agg(F.max("count")).first()[0] / NUM_ROWS

    assert get_max_partition_fraction(rows.join(known, "key", "left")) > 1 / 3
    assert get_max_partition_fraction(lookup(rows, known, "key", "id")) < 1 / 4


def test_small_lookup_table_is_broadcast_without_salting(rows, known, capsys):
    lookup(rows, known, "key", "id").explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_salt_counts_scale_with_hot_key_frequency(spark, no_broadcasts):
    """Use 600 keys of 2,000 to 8,000 rows and one of a million, with 8,000 rows per partition."""
    num_partitions = 500
    keys = spark.range(601).selectExpr(
        "id AS key", "if(id = 600, 1000000, 2000 + 10 * id) AS n"
    )
    skewed_df = keys.selectExpr("key", "explode(sequence(1, n)) AS id")
    with temporary_setting(spark, "spark.sql.shuffle.partitions", num_partitions):
        sample = HotKeySample(skewed_df, "key")
        salt_counts = dict(keys.select("key", sample.salts("key")).collect())
        partition_sizes = (
            lookup(skewed_df, keys, "key", "id", like=sample)
            .groupBy(F.spark_partition_id())
            .count()
        )
        max_size, mean_size = partition_sizes.agg(
            F.max("count"), F.avg("count")
        ).first()
    assert sum(count > 1 for count in salt_counts.values()) > 500
    assert salt_counts[600] > 100 * salt_counts[300]
    assert sum(salt_counts.values()) < 2 * SPLITS_PER_PARTITION * num_partitions + len(
        salt_counts
    )
    assert max_size < 3.5 * mean_size


def test_hot_key_sample_supports_multiple_join_keys(no_broadcasts, rows):
    sample = HotKeySample(rows, "key", "id")
    assert sample.salts("key") is not None
    assert sample.salts("id") is None
