"""The command line: ``python -m tillhouse <command>``, or the same under ``spark-submit``."""

from __future__ import annotations

import signal
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timedelta
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from tillhouse import tables
from tillhouse.functions.times import utc_now
from tillhouse.marts.order_report import order_report
from tillhouse.operators.audits import check_operational_integrity
from tillhouse.operators.ledger import FACT_TYPES
from tillhouse.operators.list_scan import QUICK_SYNC, REGULAR_SYNC
from tillhouse.plans import (
    checkpoints,
    dimensions,
    extract,
    ingest,
    ledger,
    polling,
    star,
    sync,
)
from tillhouse.queries.catalogue import all_queries
from tillhouse.session import build_session
from tillhouse.sources.envelopes import parse_envelopes
from tillhouse.sources.files import SharedPath
from tillhouse.sources.folders import read_responses, stream_responses, table_path
from tillhouse.sources.order_service import OrderService, password_from_folder
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import (
    customer_versions,
    detail_match,
    hourly_counters,
    live_metrics,
    order_sync,
    write_once,
)
from tillhouse.streaming.runner import run_until

IMPORTABLE_TABLES = (
    *tables.OPERATIONAL_TABLES,
    tables.LEDGER,
    tables.CHECKPOINTS,
    tables.PAGE_TRACKERS,
    tables.CUSTOMER_VERSIONS,
    tables.ACCOUNTS,
    tables.LOGINS,
)
STREAMS = {
    "order-sync": order_sync.start_order_sync,
    "new-orders": write_once.start_new_orders,
    "payment-facts": write_once.start_payment_facts,
    "hourly-counters": hourly_counters.start_hourly_counters,
    "restaurant-days": live_metrics.start_restaurant_days,
    "customer-lifetime": live_metrics.start_customer_lifetime,
    "customer-versions": customer_versions.start_customer_versions,
    "detail-match": detail_match.start_detail_match,
}

Command = Callable[[Warehouse, Namespace], DataFrame | None]


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command, and show or save the report that it returns."""
    options = _build_parser().parse_args(arguments)
    spark = spark or build_session(f"tillhouse {options.command}")
    with scratch_scope(spark):
        report = options.run(Warehouse(spark, options.warehouse), options)
        if report is not None and options.save:
            report.write.parquet(options.save)
        elif report is not None:
            report.show(options.rows, truncate=False)


def adopt(warehouse: Warehouse, options: Namespace) -> None:
    """Start a warehouse from a folder of exported tables, which are read in place."""
    paths = {table: table_path(options.tables, table) for table in IMPORTABLE_TABLES}
    found = [
        table
        for table in IMPORTABLE_TABLES
        if SharedPath(warehouse.spark, paths[table]).exists()
    ]
    if not found:
        raise SystemExit(f"no <table>.parquet in {options.tables}")
    with warehouse.transaction():
        for table in found:
            warehouse.adopt(table, paths[table])
        if tables.CUSTOMER_VERSIONS in found:
            warehouse.adopt(tables.DIM_CUSTOMER, paths[tables.CUSTOMER_VERSIONS])
    print("adopted", ", ".join(warehouse.locations()))


def poll(warehouse: Warehouse, options: Namespace) -> DataFrame | None:
    """Ask the order service for what is new and land the answers; with --sync, load them too."""
    hours = polling.RunningHours(*options.hours, options.days)
    if not hours.include(options.now):
        print("outside running hours; nothing was requested")
        return None
    service = OrderService(
        options.url,
        partial(password_from_folder, options.passwords),
        connections=options.connections,
        pause_seconds=options.pause,
    )
    accounts = warehouse.spark.read.parquet(options.accounts)
    responses = polling.poll(
        service,
        accounts,
        warehouse.read(tables.CHECKPOINTS),
        options.landing or warehouse.root,
        options.now,
        hours,
        options.rules,
        warehouse.read(tables.ORDERS) if options.duplicate_checks else None,
    )
    if not options.sync:
        return polling.poll_summary(accounts, responses)
    scan = (options.duplicate_checks, options.rules)
    return sync.run_sync_cycle(
        warehouse, *responses, options.now, *scan, whole_scans_only=True
    )


def sync_cycle(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Run one sync cycle over landed pages and envelopes."""
    scan = (options.duplicate_checks, options.rules, options.whole_scans_only)
    return sync.run_sync_cycle(
        warehouse, *_read_landed_responses(warehouse, options), options.now, *scan
    )


def resync(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Reset checkpoints and load every listed order again."""
    return sync.resync(
        warehouse,
        *_read_landed_responses(warehouse, options),
        options.now,
        options.restaurant,
    )


def load(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Load a folder of envelopes into the operational tables and the star."""
    envelopes = read_responses(
        warehouse.spark, options.envelopes, tables.ENVELOPES, options.format
    )
    if options.operational_only:
        return ingest.ingest_envelopes(warehouse, envelopes)
    parsed = materialize(parse_envelopes(envelopes))
    star.load_envelopes(warehouse, parsed, options.now)
    return star.control_totals(warehouse)


def build_star(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Bring the whole star up to date with the operational tables."""
    star.load_star_schema(warehouse, options.now)
    return star.control_totals(warehouse)


def keep_history(warehouse: Warehouse, options: Namespace) -> None:
    """From now on, give a customer whose contact details change a new dimension row."""
    dimensions.enable_customer_history(warehouse, options.now)


def catch_up(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Compute the metrics of the orders that the ledger shows as unprocessed."""
    return star.catch_up(warehouse, options.now)


def reset_ledger(warehouse: Warehouse, options: Namespace) -> None:
    """Remove the ledger marks of some orders, so that the next catch-up computes them again."""
    ledger.delete_ledger_entries(
        warehouse, warehouse.spark.read.parquet(options.orders), options.fact_type
    )


def move_checkpoints(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Set checkpoints back, to prepare a partial or a full resync."""
    scope = (options.now, options.restaurant, options.dry_run)
    if options.full:
        return checkpoints.reset_checkpoints(warehouse, *scope)
    if options.first_order_of:
        return checkpoints.set_to_first_order(warehouse, options.first_order_of, *scope)
    target = options.from_date or options.now - timedelta(days=options.days_back)
    return checkpoints.rewind_checkpoints(warehouse, target, *scope)


def migrate_checkpoints(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Replace page-based progress records by checkpoints at the newest stored order."""
    return checkpoints.migrate_page_trackers(warehouse, options.now)


def stream(warehouse: Warehouse, options: Namespace) -> None:
    """Follow a landing folder. An interrupt or SIGTERM stops it after the current batch."""
    follow = partial(
        stream_responses,
        warehouse.spark,
        file_format=options.format,
        files_per_batch=options.files_per_batch,
    )
    sources = [follow(options.envelopes, tables.ENVELOPES)]
    if options.job == "detail-match":
        if not options.pages:
            raise SystemExit("detail-match needs --pages")
        sources.insert(0, follow(options.pages, tables.PAGES))
    start = STREAMS[options.job]
    if options.job == "hourly-counters":
        start = partial(start, landing_delay_hours=options.landing_delay_hours)
    stop = Event()
    for number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(number, lambda *_: stop.set())
    run_until(stop, start(warehouse, *sources, options.interval))


def publish_report(warehouse: Warehouse, options: Namespace) -> None:
    """Publish one wide row per order, in a folder per month."""
    extract.publish_months(
        order_report(warehouse.read, options.month), options.to, options.month
    )


def audit(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Count violations of foreign keys and uniqueness in the operational tables and the star."""
    return check_operational_integrity(warehouse.read).union(
        star.check_star_integrity(warehouse)
    )


def compact(warehouse: Warehouse, _: Namespace) -> None:
    """Write each operational and star table anew as full, sorted files, and list all files."""
    with warehouse.transaction():
        for table in (*IMPORTABLE_TABLES, *tables.DIMENSIONS, *tables.FACTS):
            warehouse.compact(table)
    for name, files in sorted(warehouse.locations().items()):
        print(name, *files)


def list_unused(warehouse: Warehouse, _: Namespace) -> None:
    """List the files that no table needs any more. Nothing is removed."""
    for path in warehouse.unused_files():
        print(path)


def query(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Run a report, or try a job, on a warehouse or a folder of tables without changing it."""
    return all_queries()[options.name](warehouse.spark, options.warehouse)


def _read_landed_responses(
    warehouse: Warehouse, options: Namespace
) -> polling.Responses:
    return polling.Responses(
        read_responses(warehouse.spark, options.pages, tables.PAGES, options.format),
        read_responses(
            warehouse.spark, options.envelopes, tables.ENVELOPES, options.format
        ),
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillhouse", description="An order warehouse for restaurants."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add(run: Command, *groups: Callable[[ArgumentParser], None]) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for add_options in (_common_options, *groups):
            add_options(command)
        return command

    add(adopt).add_argument("--tables", required=True, help="folder of <table>.parquet")
    add(poll, _poll_options, _scan_options)
    add(sync_cycle, _page_options, _envelope_options, _scan_options).add_argument(
        "--whole-scans-only",
        action="store_true",
        help="hold a checkpoint if pages of its list failed or are missing, as poll --sync does",
    )
    add(resync, _page_options, _envelope_options, _restaurant_options)
    add(load, _envelope_options).add_argument(
        "--operational-only",
        action="store_true",
        help="leave the star to a later build-star",
    )
    add(build_star)
    add(keep_history)
    add(catch_up)
    add(reset_ledger, _ledger_options)
    add(move_checkpoints, _target_options, _restaurant_options)
    add(migrate_checkpoints)
    add(stream, _stream_options, _envelope_options)
    add(publish_report, _report_options)
    add(audit)
    add(compact)
    add(list_unused)
    add(query, _query_options)
    return parser


def _common_options(command: ArgumentParser) -> None:
    add = command.add_argument
    add("warehouse", help="root folder of the warehouse")
    add(
        "--now",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="the run's time, in UTC",
    )
    add("--rows", type=int, default=50, help="rows of the report to show")
    add(
        "--save",
        metavar="FOLDER",
        help="write the whole report to a new Parquet folder instead",
    )


def _page_options(command: ArgumentParser) -> None:
    command.add_argument("--pages", required=True, help="the list pages of one poll")


def _envelope_options(command: ArgumentParser) -> None:
    command.add_argument("--envelopes", required=True, help="landed order envelopes")
    command.add_argument("--format", choices=["parquet", "json"], default="parquet")


def _scan_options(command: ArgumentParser) -> None:
    command.set_defaults(rules=REGULAR_SYNC)
    add = command.add_argument
    add(
        "--duplicate-checks",
        action="store_true",
        help="skip orders that are already known",
    )
    add(
        "--quick",
        dest="rules",
        action="store_const",
        const=QUICK_SYNC,
        help="five pages at most",
    )


def _restaurant_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--restaurant", type=int, nargs="+", metavar="ID", help="default: all"
    )


def _poll_options(command: ArgumentParser) -> None:
    add = command.add_argument
    usual = polling.RunningHours()
    add("--url", required=True, help="base address of the order service")
    add("--accounts", required=True, help="Parquet table of restaurant_id and login")
    add(
        "--passwords",
        required=True,
        help="folder on each executor with one file per login",
    )
    add(
        "--landing",
        help="folder in which responses land; default: the warehouse's root",
    )
    add("--connections", type=int, default=OrderService.connections)
    add(
        "--pause",
        type=float,
        default=OrderService.pause_seconds,
        help="seconds between requests",
    )
    add(
        "--hours",
        type=time.fromisoformat,
        nargs=2,
        default=[usual.start, usual.end],
        help="in UTC",
    )
    add("--days", type=int, nargs="+", default=usual.days, help="Monday is 1")
    add("--sync", action="store_true", help="run a sync cycle on the responses")


def _ledger_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--orders", required=True, help="Parquet table with a column order_id"
    )
    command.add_argument("--fact-type", choices=FACT_TYPES, help="default: all")


def _target_options(command: ArgumentParser) -> None:
    add = command.add_mutually_exclusive_group(required=True).add_argument
    add(
        "--from-date",
        type=datetime.fromisoformat,
        help="to the last order before this time",
    )
    add("--days-back", type=int, help="to the last order before this many days ago")
    add(
        "--first-order-of",
        type=date.fromisoformat,
        help="to the first order from this day on",
    )
    add("--full", action="store_true", help="to the start")
    command.add_argument(
        "--dry-run", action="store_true", help="show the result, write nothing"
    )


def _stream_options(command: ArgumentParser) -> None:
    add = command.add_argument
    add("job", choices=STREAMS)
    add("--pages", help="landed list pages, for detail-match")
    add(
        "--interval",
        help='such as "5 minutes"; without it the job ends when it has caught up',
    )
    add("--files-per-batch", type=int)
    add(
        "--landing-delay-hours",
        type=int,
        default=0,
        help="how long hourly-counters waits",
    )


def _report_options(command: ArgumentParser) -> None:
    command.add_argument("--to", required=True, help="folder of the published report")
    command.add_argument(
        "--month", type=int, nargs="+", metavar="YYYYMM", help="default: all"
    )


def _query_options(command: ArgumentParser) -> None:
    queries = all_queries()
    command.add_argument(
        "name", choices=queries, metavar="name", help="one of those below"
    )
    command.formatter_class = RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}\n    {each.__doc__}" for name, each in queries.items()
    )
