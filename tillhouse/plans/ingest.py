"""Load envelopes into the operational tables."""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.flatten import extract_latest_rows
from tillhouse.operators.merge import last_per_key
from tillhouse.session import run_concurrently
from tillhouse.sources.envelopes import (
    FETCH_ORDER,
    parse_envelopes,
    get_rejected_envelopes,
    filter_valid_envelopes,
)
from tillhouse.sources.keys import KeySet
from tillhouse.sources.scratch import materialize, materialize_result
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import OPERATIONAL_TABLES, REJECTED_ENVELOPES, Table


class MergeResult(NamedTuple):
    """The source rows of a merge, their keys, and the matching target rows before the merge."""

    offered: DataFrame
    keys: KeySet
    previous: DataFrame


def merge_latest(
    warehouse: Warehouse, table: Table, envelopes: DataFrame
) -> MergeResult:
    """Upsert valid envelopes into an operational table, keeping the latest fetch for each key."""
    source_rows = materialize(extract_latest_rows(envelopes, table), packed=True)
    keys = KeySet(source_rows.select(table.key))
    with warehouse.transaction():
        result = MergeResult(source_rows, keys, warehouse.read(table, keys))
        warehouse.rewrite(table, keys, _resolve_latest_rows(warehouse, table, result))
    return result


def quarantine(warehouse: Warehouse, parsed: DataFrame) -> DataFrame:
    """Store invalid parsed envelopes, including their bodies, for inspection."""
    return warehouse.insert_absent(REJECTED_ENVELOPES, get_rejected_envelopes(parsed))


def ingest_parsed(warehouse: Warehouse, parsed: DataFrame) -> dict[Table, MergeResult]:
    """Merge materialized, parsed envelopes into the operational tables; quarantine invalid ones."""
    steps = [
        partial(merge_latest, warehouse, table, filter_valid_envelopes(parsed))
        for table in OPERATIONAL_TABLES
    ]
    with warehouse.transaction():
        *merge_results, _ = run_concurrently(
            warehouse.spark, *steps, partial(quarantine, warehouse, parsed)
        )
    return dict(zip(OPERATIONAL_TABLES, merge_results))


def ingest_envelopes(warehouse: Warehouse, envelopes: DataFrame) -> DataFrame:
    """Load landed envelopes into the operational tables only, and return row counts per table."""

    def load_and_count() -> DataFrame:
        with warehouse.transaction():
            before = {table: warehouse.read(table) for table in OPERATIONAL_TABLES}
            merge_results = ingest_parsed(
                warehouse, materialize(parse_envelopes(envelopes))
            )
        counts = [
            _row_counts(table, result, before[table], warehouse.read(table))
            for table, result in merge_results.items()
        ]
        return reduce(DataFrame.union, counts)

    return materialize_result(warehouse.spark, load_and_count)


def _resolve_latest_rows(
    warehouse: Warehouse, table: Table, result: MergeResult
) -> DataFrame:
    """For each source key, return the source or target row, whichever was fetched later."""
    if not result.keys.are_many:
        return last_per_key(
            result.offered.union(result.previous), table.key, FETCH_ORDER
        )
    # Compare only the key and fetch order columns to avoid shuffling full rows.
    source, target = [
        df.select(*table.key, F.struct(*FETCH_ORDER).alias(name))
        for df, name in ((result.offered, "offered"), (result.previous, "stored"))
    ]
    matched = source.hint("merge").join(target, table.key)
    stale_source_keys = KeySet(
        materialize(matched.filter("stored > offered").select(table.key))
    )
    newer_target_rows = last_per_key(
        warehouse.read(table, stale_source_keys), table.key, FETCH_ORDER
    )
    return stale_source_keys.others(result.offered, table.key).unionByName(
        newer_target_rows
    )


def _row_counts(
    table: Table, result: MergeResult, before: DataFrame, after: DataFrame
) -> DataFrame:
    dfs_by_tag = {
        "offered": result.offered,
        "found": result.previous,
        "before": before,
        "after": after,
    }
    tagged = reduce(
        DataFrame.union,
        [df.select(F.lit(tag).alias("tag")) for tag, df in dfs_by_tag.items()],
    )
    return tagged.selectExpr(
        *[f"count_if(tag = '{tag}') AS {tag}" for tag in dfs_by_tag]
    ).selectExpr(
        f"'{table.name}' AS table_name",
        "offered - found AS inserted",
        "found AS updated",
        "before - found AS kept",
        "after AS rows_after",
    )
