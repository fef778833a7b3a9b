"""Tests for keyed table operations and atomic multi-table transactions."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from tests.builders import make_df, store, values
from tillhouse.session import run_concurrently
from tillhouse.sources.keys import KeySet
from tillhouse.sources.scratch import (
    materialize,
    materialize_result,
    scratch_path,
    scratch_scope,
)
from tillhouse.sources.warehouse import ConcurrentWriteError, Warehouse
from tillhouse.tables import Table

STOCK = Table("stock", ["item"], {"item": "bigint", "amount": "bigint"})
PRICES = Table("prices", ["item"], {"item": "bigint", "price": "bigint"})


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.root)


@pytest.mark.parametrize("few_keys", [500, 1])
def test_deletes_inserts_and_upserts_match_dict_semantics(
    spark, tmp_path, monkeypatch, few_keys
):
    monkeypatch.setattr("tillhouse.sources.keys.FEW_KEYS", few_keys)
    warehouse = Warehouse(spark, str(tmp_path), file_rows=4)
    rng = random.Random(9)
    expected = {item: rng.getrandbits(40) for item in range(20)}
    store(warehouse, STOCK, expected.items())
    for step in range(9):
        batch = {item: step for item in rng.sample(range(-3, 12), 4)}
        batch_df = make_df(spark, STOCK, batch.items()).coalesce(1)
        if step % 3 == 0:
            warehouse.delete(STOCK, batch_df)
            expected = {
                item: amount for item, amount in expected.items() if item not in batch
            }
        elif step % 3 == 1:
            warehouse.insert_absent(STOCK, batch_df)
            expected = batch | expected
        else:
            warehouse.upsert(STOCK, batch_df)
            expected |= batch
        assert values(reopen_warehouse(warehouse).read(STOCK)) == sorted(
            expected.items()
        )
    assert warehouse.greatest(STOCK, "item") == 19


def test_small_batches_rewrite_only_affected_files(spark, tmp_path, capsys):
    warehouse = Warehouse(spark, str(tmp_path), file_rows=100)
    warehouse.replace(
        STOCK, spark.range(3000).selectExpr("2999 - id AS item", "0 AS amount")
    )
    for step in range(20):
        files_before = set(warehouse.locations()["stock"])
        store(warehouse, STOCK, [(step * 150, 1)])
        files_after = set(warehouse.locations()["stock"])
        assert len(files_before - files_after) == len(files_after - files_before) == 1
    assert len(warehouse.unused_files()) == 20

    items_per_file = [
        pq.read_table(urlsplit(path).path)["item"].to_pylist() for path in files_after
    ]
    assert [item for items in sorted(items_per_file) for item in items] == list(
        range(3000)
    )
    warehouse.read(STOCK).explain()
    assert "Join" not in capsys.readouterr().out
    assert warehouse.read(STOCK).filter("amount = 1").count() == 20


@pytest.mark.parametrize("few_keys", [500, 0])
def test_composite_keys_match_on_all_columns_and_never_on_null(
    spark, monkeypatch, few_keys
):
    monkeypatch.setattr("tillhouse.sources.keys.FEW_KEYS", few_keys)
    schema = "id bigint, name string"
    matched_rows = [(1, "it's \\"), (2, "b")]
    unmatched_rows = [(None, "b"), (1, None), (1, "b")]
    df = make_df(spark, schema, matched_rows + unmatched_rows)
    keys = KeySet(make_df(spark, schema, matched_rows + unmatched_rows[:2]))
    assert values(keys.matching(df, ["id"])) == matched_rows
    assert values(keys.others(df, ["id"])) == unmatched_rows


def test_lookup_does_not_match_overwritten_values(spark, warehouse):
    store(warehouse, STOCK, [(1, 10), (2, 10), (3, 20)])
    store(warehouse, STOCK, [(1, 20), (3, 10)])
    store(warehouse, STOCK, [(3, 30), (4, 10)])
    assert values(warehouse.read(STOCK, make_df(spark, "amount bigint", [(10,)]))) == [
        (2, 10),
        (4, 10),
    ]


def test_transaction_is_visible_to_other_readers_only_after_commit(warehouse):
    with warehouse.transaction():
        store(warehouse, STOCK, [(1, 1)])
        assert values(warehouse.read(STOCK)) == [(1, 1)]
        assert not reopen_warehouse(warehouse).has(STOCK)
        store(warehouse, PRICES, [(1, 5)])
    assert sorted(reopen_warehouse(warehouse).locations()) == ["prices", "stock"]


def test_failed_write_rolls_back_all_tables(spark, warehouse):
    store(warehouse, STOCK, [(1, 1)])
    failing_df = spark.range(1).selectExpr("id AS item", "raise_error('lost') AS price")
    with pytest.raises(Exception, match="lost"), warehouse.transaction():
        run_concurrently(
            spark,
            lambda: store(warehouse, STOCK, [(1, 2)]),
            lambda: warehouse.upsert(PRICES, failing_df),
        )
    for reader in (warehouse, reopen_warehouse(warehouse)):
        assert values(reader.read(STOCK)) == [(1, 1)]
        assert not reader.has(PRICES)


def test_conflicting_writer_fails_and_can_retry(warehouse):
    with pytest.raises(ConcurrentWriteError), warehouse.transaction():
        store(warehouse, STOCK, [(1, 1)])
        store(reopen_warehouse(warehouse), STOCK, [(2, 2)])
    store(warehouse, STOCK, [(3, 3)])
    assert values(warehouse.read(STOCK)) == [(2, 2), (3, 3)]


def test_rollback_does_not_affect_writes_from_unrelated_thread(warehouse):
    with ThreadPoolExecutor() as pool, pytest.raises(
        InterruptedError
    ), warehouse.transaction():
        future = pool.submit(store, warehouse, PRICES, [(1, 5)])
        store(warehouse, STOCK, [(1, 1)])
        raise InterruptedError
    future.result()
    assert list(reopen_warehouse(warehouse).locations()) == ["prices"]


def test_read_returns_snapshot(warehouse):
    store(warehouse, STOCK, [(1, 1)])
    snapshot = warehouse.read(STOCK)
    store(warehouse, STOCK, [(1, 2)])
    warehouse.compact(STOCK)
    assert values(snapshot) == [(1, 1)]


def test_adopt_preserves_source_files_and_table_is_plain_parquet(
    spark, warehouse, tmp_path
):
    export_path = str(tmp_path / "export")
    make_df(spark, STOCK, [(1, 1), (2, 2)]).write.parquet(export_path)
    warehouse.adopt(STOCK, export_path)
    warehouse.upsert(
        STOCK,
        make_df(spark, STOCK, [(3, 3)]),
        delete=make_df(spark, STOCK, [(1, None)]),
    )
    assert values(spark.read.parquet(*warehouse.locations()["stock"])) == [
        (2, 2),
        (3, 3),
    ]
    assert values(spark.read.parquet(export_path)) == [(1, 1), (2, 2)]
    with pytest.raises(ValueError, match="already holds data"):
        warehouse.adopt(STOCK, export_path)


def test_branch_writes_do_not_modify_source_warehouse(warehouse, tmp_path):
    store(warehouse, STOCK, [(1, 1)])
    branch = warehouse.branch(str(tmp_path / "branch"))
    store(branch, STOCK, [(2, 2)])
    assert values(branch.read(STOCK)) == [(1, 1), (2, 2)]
    assert values(reopen_warehouse(warehouse).read(STOCK)) == [(1, 1)]


def test_scratch_scope_deletes_only_files_written_in_scope(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlsplit(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, lambda: get_first_input_file(materialize(spark.range(1)))
        )
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()

    intermediate_dfs = []

    def job():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    assert values(materialize_result(spark, job)) == [(1,), (2,)]
    assert not get_first_input_file(intermediate_dfs[0]).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_shared_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert scratch_path(configured_session, "stage").startswith(
        "hdfs:///shared/tillhouse/stage-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "stage")
