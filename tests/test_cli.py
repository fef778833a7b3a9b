"""End-to-end CLI tests, from importing exported tables to publishing a report."""

from __future__ import annotations

import signal

import pytest

from tests.builders import make_envelope, make_df, values
from tests.comparison import assert_matches_sql
from tillhouse import cli
from tillhouse.plans.extract import published_folders
from tillhouse.queries.inputs import read_pages
from tillhouse.queries.statements import load_sql
from tillhouse.sources.folders import land_responses
from tillhouse.streaming.write_once import NEW_ORDERS
from tillhouse.tables import CHECKPOINTS, ENVELOPES, FACT_ORDERS, LEDGER


@pytest.fixture
def run(spark, warehouse):
    def run_command(command: str, *arguments: object) -> None:
        cli.main(
            [command, warehouse.root, *map(str, arguments), "--now", "2025-07-01"],
            spark,
        )
        warehouse.refresh()

    return run_command


def test_warehouse_workflow_end_to_end(
    spark, warehouse, run, tiny_data, tmp_path, capsys
):
    run("adopt", "--tables", tiny_data)
    run("query", "top_customers", "--save", tmp_path / "top")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "top")), load_sql("top_customers"), tiny_data
    )

    run("migrate-checkpoints")
    migrated_checkpoints = values(warehouse.read(CHECKPOINTS))
    run("move-checkpoints", "--full", "--dry-run")
    assert values(warehouse.read(CHECKPOINTS)) == migrated_checkpoints
    run("move-checkpoints", "--days-back", 90)
    assert values(warehouse.read(CHECKPOINTS)) != migrated_checkpoints

    envelopes_path = f"{tiny_data}/order_envelopes.parquet"
    run(
        "sync-cycle",
        "--pages",
        f"{tiny_data}/order_pages.parquet",
        "--envelopes",
        envelopes_path,
    )
    assert "total_orders_synced" in capsys.readouterr().out
    assert not warehouse.read(FACT_ORDERS).isEmpty()

    run("publish-report", "--to", tmp_path / "report", "--month", 202505)
    assert list(published_folders(spark, str(tmp_path / "report"))) == [202505]

    run("compact")
    dirs_per_table = [
        {path.rpartition("/")[0] for path in paths}
        for paths in warehouse.locations().values()
    ]
    assert max(map(len, dirs_per_table)) == 1


def test_catch_up_and_reset_ledger_after_operational_only_load(
    spark, warehouse, run, tmp_path
):
    landing_dir = tmp_path / "landing"
    land_responses(make_df(spark, ENVELOPES, [make_envelope(1, 5)]), str(landing_dir))
    run("load", "--envelopes", landing_dir, "--operational-only")
    assert not warehouse.has(FACT_ORDERS)

    run("catch-up")
    run("reset-ledger", "--orders", landing_dir, "--fact-type", "customer_metrics")
    assert values(warehouse.read(LEDGER), "order_id", "fact_type") == [
        (5, "restaurant_metrics")
    ]

    run("audit", "--save", tmp_path / "audit")
    assert (
        spark.read.parquet(str(tmp_path / "audit")).filter("violations > 0").isEmpty()
    )


def test_poll_without_password_records_failed_requests(spark, warehouse, run, tmp_path):
    accounts_df = make_df(
        spark, "restaurant_id bigint, login string", [(1, "made-up login")]
    )
    accounts_df.write.parquet(str(tmp_path / "accounts"))
    service_args = [
        "--url",
        "stand-in://orders",
        "--passwords",
        tmp_path,
        "--hours",
        "00:00",
        "01:00",
    ]
    run("poll", *service_args, "--accounts", tmp_path / "accounts")
    assert values(read_pages(spark, warehouse.root), "page_index", "body") == [
        (1, None),
        (2, None),
        (3, None),
    ]


def test_stream_ingests_json_files(spark, warehouse, run, tmp_path, monkeypatch):
    monkeypatch.setattr(signal, "signal", lambda *_: None)
    envelopes_df = make_df(spark, ENVELOPES, [make_envelope(1, 5), make_envelope(2, 5)])
    land_responses(envelopes_df, str(tmp_path / "landing"), "json")
    run("stream", "new-orders", "--envelopes", tmp_path / "landing", "--format", "json")
    assert values(warehouse.read(NEW_ORDERS), "order_id", "fetch_id") == [(5, 1)]


@pytest.mark.parametrize(
    "arguments",
    [
        ["move-checkpoints"],
        ["move-checkpoints", "--full", "--days-back", 1],
        ["query", "nonsense"],
    ],
)
def test_rejects_invalid_arguments(run, arguments):
    with pytest.raises(SystemExit):
        run(*arguments)
