"""Poll the order service for all restaurants and write the responses to the landing zone.

The length of an order list is not known in advance, so pages are requested in batches of growing
size for all restaurants at once. After each batch, the list scan finds which lists need more pages.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime, time
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.list_scan import (
    REGULAR_SYNC,
    StopRules,
    find_completed_scans,
    orders_to_fetch,
)
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ordering import with_surrogate_keys
from tillhouse.sources.files import SharedPath
from tillhouse.sources.folders import land_responses, landing_path, read_responses
from tillhouse.sources.order_service import OrderService
from tillhouse.sources.scratch import materialize
from tillhouse.tables import ENVELOPES, PAGES, Table

FIRST_WAVE_PAGES = 3
WAVE_GROWTH_FACTOR = 3


@dataclass(frozen=True)
class RunningHours:
    """When polling is allowed, in UTC. Hours may span midnight; Monday is day 1."""

    start: time = time(1)
    end: time = time(22)
    days: Collection[int] = range(1, 8)

    def include(self, timestamp: datetime) -> bool:
        bound_checks = (timestamp.time() >= self.start, timestamp.time() <= self.end)
        in_window = any(bound_checks) if self.end < self.start else all(bound_checks)
        return in_window and timestamp.isoweekday() in self.days


class Responses(NamedTuple):
    """The pages and envelopes landed by one poll, which are the inputs to a sync cycle."""

    pages: DataFrame
    envelopes: DataFrame


def poll(
    service: OrderService,
    accounts: DataFrame,
    checkpoints: DataFrame,
    landing: str,
    now: datetime,
    hours: RunningHours = RunningHours(),
    rules: StopRules = REGULAR_SYNC,
    stored_orders: DataFrame | None = None,
) -> Responses:
    """Paginate each order list until a stop rule applies, then fetch order details up to that point.

    ``accounts`` has one ``login`` per ``restaurant_id``. Responses land in a new subfolder of
    ``<landing>/order_pages`` and of ``<landing>/order_envelopes``. No requests are sent outside
    ``hours``. Passing ``stored_orders`` enables duplicate checks, which reduce detail requests.
    """
    spark = accounts.sparkSession
    if not hours.include(now):
        return Responses(PAGES.empty(spark), ENVELOPES.empty(spark))
    accounts = accounts.select("restaurant_id", "login").dropna()
    folder = f"{now:%Y%m%dT%H%M%S}-{uuid4().hex}"
    fetched_pages = _fetch_lists(service, accounts, checkpoints, rules)
    pages = _land_responses(fetched_pages, PAGES, "page_index", landing, folder)
    pending_orders = orders_to_fetch(pages, checkpoints, rules, stored_orders)
    order_ids = materialize(
        pending_orders.select("restaurant_id", "order_id").distinct()
    )
    requests = lookup(order_ids, accounts, "restaurant_id", "order_id", "inner")
    details = materialize(service.fetch_details(requests))
    return Responses(
        pages, _land_responses(details, ENVELOPES, "order_id", landing, folder)
    )


def poll_summary(accounts: DataFrame, responses: Responses) -> DataFrame:
    """Count total and failed page and detail requests per restaurant."""
    summary = accounts.select("restaurant_id")
    for request_type, df in (
        ("pages", responses.pages),
        ("details", responses.envelopes),
    ):
        counts = df.groupBy("restaurant_id").agg(
            F.count("*").alias(request_type),
            F.count_if(F.isnull("body")).alias(f"failed_{request_type}"),
        )
        summary = summary.join(counts, "restaurant_id", "left")
    return summary.fillna(0)


def _fetch_lists(
    service: OrderService, accounts: DataFrame, checkpoints: DataFrame, rules: StopRules
) -> DataFrame:
    batches, pending_accounts = [], accounts
    start_page, end_page = 1, FIRST_WAVE_PAGES
    while True:
        end_page = min(end_page, rules.last_page or end_page)
        requests = pending_accounts.withColumn(
            "page_index", F.expr(f"explode(sequence({start_page}, {end_page}))")
        )
        # Materialize immediately so that later Spark actions do not resend the requests.
        batch = materialize(service.fetch_pages(requests)).withColumn(
            "page_id", F.col("page_index")
        )
        batches.append(batch)
        pages = reduce(DataFrame.union, batches)
        if end_page == rules.last_page:
            return pages
        responding_accounts = (
            batch.filter("body IS NOT NULL").select(accounts.columns).distinct()
        )
        pages_to_scan = lookup(
            pages, responding_accounts, "restaurant_id", "page_index", "semi"
        )
        completed_scans = find_completed_scans(pages_to_scan, checkpoints, rules)
        pending_accounts = materialize(
            responding_accounts.join(completed_scans, "restaurant_id", "anti")
        )
        if pending_accounts.isEmpty():
            return pages
        start_page = end_page + 1
        end_page = end_page * WAVE_GROWTH_FACTOR


def _land_responses(
    responses: DataFrame, table: Table, tiebreaker_col: str, landing: str, folder: str
) -> DataFrame:
    """Assign IDs in arrival order, continuing the existing sequence, and land the responses."""
    spark = responses.sparkSession
    root = landing_path(landing, table)
    SharedPath(spark, root).make_folder()
    existing = read_responses(spark, root, table)
    keyed_responses = with_surrogate_keys(
        responses, *table.key, ["fetched_at", "restaurant_id", tiebreaker_col], existing
    )
    # Readers skip names with a leading underscore, so the rename publishes the poll atomically.
    land_responses(table.conform(keyed_responses), f"{root}/_{folder}")
    SharedPath(spark, f"{root}/_{folder}").move_to(f"{root}/{folder}")
    return read_responses(spark, f"{root}/{folder}", table)
