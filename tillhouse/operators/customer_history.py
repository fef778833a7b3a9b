"""Customer history: SCD Type 2 versioning and point-in-time joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.operators.ordering import Ordering
from tillhouse.sources.envelopes import FETCH_ORDER
from tillhouse.sources.scratch import materialize
from tillhouse.tables import CONTACT_DETAILS

_OBSERVATION_ORDERING = Ordering(by=["customer_id"], order=FETCH_ORDER)

# At equal timestamps, version boundaries sort before orders.
_TIMELINE_ORDERING = Ordering(
    by=["customer_id"], order=["never", "at", "is_order", "id"]
)


def build_version_history(observations: DataFrame) -> DataFrame:
    """Build numbered versions with validity intervals from per-envelope customer observations.

    A new version starts whenever the contact details differ from the previous observation;
    ``fetch_id`` identifies the observation that started it.
    """
    deduplicated = observations.select(
        "customer_id", *FETCH_ORDER, *CONTACT_DETAILS
    ).distinct()
    blocks = _OBSERVATION_ORDERING.split(deduplicated).withColumn(
        "details", F.struct(*CONTACT_DETAILS)
    )
    changes = materialize(
        _OBSERVATION_ORDERING.previous(blocks, "details", "before")
        .filter("details IS DISTINCT FROM before")
        .drop("details", "before")
    )
    numbered = _OBSERVATION_ORDERING.running_sums(changes, version=F.lit(1))
    return _OBSERVATION_ORDERING.following(
        numbered, "fetched_at", "expiration_date"
    ).selectExpr(
        "customer_id",
        "int(version) AS version",
        "fetch_id",
        *CONTACT_DETAILS,
        "fetched_at AS effective_date",
        "expiration_date",
        "expiration_date IS NULL AS is_current",
    )


def join_versions_as_of(
    orders: DataFrame, versions: DataFrame, *columns: str
) -> DataFrame:
    """Look up the key and ``columns`` of the customer version in effect for each dated order.

    If versions overlap, the one with the greatest (effective_date, customer_key) is used.

    Joining on customer alone would produce a Cartesian product of its orders and versions.
    Instead, version boundaries split each customer's timeline into numbered slots. A running
    count assigns each order to a slot, and each slot maps to at most one version.
    """
    valid_versions = versions.filter(
        "expiration_date IS NULL OR expiration_date > effective_date"
    )
    boundary_events = valid_versions.selectExpr(
        "customer_id",
        "explode(array(effective_date, expiration_date)) AS at",
        "false AS is_order",
        "customer_key AS id",
    )
    order_events = orders.filter("creation_date IS NOT NULL").selectExpr(
        "customer_id", "creation_date AS at", "true AS is_order", "order_id AS id"
    )
    timeline = _TIMELINE_ORDERING.split(
        boundary_events.union(order_events).withColumn("never", F.isnull("at"))
    )
    order_slots = materialize(
        _TIMELINE_ORDERING.running_sums(timeline, slot=F.expr("int(NOT is_order)"))
        .filter("is_order")
        .select("id", "customer_id", "at", "slot")
    )
    version_slots = (
        _TIMELINE_ORDERING.running_sums(timeline.filter("NOT is_order"), slot=F.lit(1))
        .groupBy(F.col("id").alias("customer_key"))
        .agg(F.min("slot").alias("slot"), F.max("slot").alias("end_slot"))
        .join(valid_versions, "customer_key")
        .withColumn("version", F.struct("effective_date", "customer_key", *columns))
        .select("customer_id", "slot", "end_slot", "version")
    )
    return (
        lookup(
            order_slots,
            _latest_version_per_slot(version_slots),
            ["customer_id", "slot"],
            "id",
        )
        .selectExpr("id AS order_id", "customer_id", "at AS creation_date", "version.*")
        .drop("effective_date")
    )


def _latest_version_per_slot(versions: DataFrame) -> DataFrame:
    """Return the maximum ``version`` covering each slot.

    A version covers the half-open range [``slot``, ``end_slot``). As in a segment tree, the range
    is covered by dyadic intervals (aligned runs of 1, 2, 4, ... slots), at most two per level.
    Each slot then joins to the one interval containing it at each level. The cost per version is
    logarithmic regardless of how many versions overlap.
    """
    interval_key = ["customer_id", "level", "stretch"]
    latest_per_interval = (
        versions.selectExpr(
            "*", "explode(sequence(0, length(bin(end_slot - slot)) - 1)) AS level"
        )
        .selectExpr(
            "*",
            "shiftright(slot - 1, level) + 1 AS first",
            "shiftright(end_slot, level) - 1 AS last",
        )
        .filter("first <= last")
        .selectExpr("*", "explode(array_distinct(array(first, last))) AS stretch")
        .groupBy(interval_key)
        .agg(F.max("version").alias("version"))
    )
    slots = (
        versions.selectExpr("customer_id", "explode(array(slot, end_slot)) AS slot")
        .selectExpr("*", "explode(sequence(0, length(bin(slot)) - 1)) AS level")
        .selectExpr("*", "shiftright(slot, level) AS stretch")
    )
    return (
        slots.join(latest_per_interval, interval_key)
        .groupBy("customer_id", "slot")
        .agg(F.max("version").alias("version"))
    )
