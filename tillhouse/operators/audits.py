"""Data quality audits: referential integrity, unbalanced payments, stale orders, failed fetches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.codes import PAID
from tillhouse.functions.money import to_pence, sum_money, sum_or_zero
from tillhouse.functions.times import truncate_to_day, hours
from tillhouse.operators.checkpoints import (
    summarize_progress,
    start_position,
    stored_position,
)
from tillhouse.operators.lookup import lookup
from tillhouse.operators.merge import last_per_key
from tillhouse.sources.envelopes import (
    FETCH_ORDER,
    select_envelope_fields,
    parse_envelopes,
    parse_valid_envelopes,
)
from tillhouse.sources.scratch import materialize
from tillhouse.tables import (
    ADDRESSES,
    CUSTOMER_VERSIONS,
    CUSTOMERS,
    LEDGER,
    ORDERS,
    PAYMENTS,
    PROMOTIONS,
    RESTAURANTS,
    Table,
)

# Foreign keys as (child, parent); the child column has the same name as the parent's key.
OPERATIONAL_LINKS = {
    "order_restaurant": (ORDERS, RESTAURANTS),
    "order_customer": (ORDERS, CUSTOMERS),
    "order_address": (ORDERS, ADDRESSES),
    "order_promotion": (ORDERS, PROMOTIONS),
    "payment_order": (PAYMENTS, ORDERS),
    "address_customer": (ADDRESSES, CUSTOMERS),
    "customer_restaurant": (CUSTOMERS, RESTAURANTS),
    "mark_order": (LEDGER, ORDERS),
}

LATE_AFTER_HOURS = 24


def check_foreign_key(
    name: str, child: DataFrame, parent: DataFrame, key: str
) -> DataFrame:
    """Return one row counting child rows with a non-null ``key`` and those that are orphaned."""
    key_counts = child.dropna(subset=key).groupBy(key).agg(F.count("*").alias("rows"))
    parent_keys = parent.select(key, F.lit(True).alias("found"))
    return key_counts.join(parent_keys, key, "left").agg(
        F.lit(name).alias("check_name"),
        sum_or_zero("rows").alias("checked"),
        sum_or_zero("rows", where=F.isnull("found")).alias("violations"),
    )


def check_not_null(name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its row count and null count, using a single scan."""
    checks = [
        F.struct(
            F.lit(f"{name}_{column}_not_null").alias("check_name"),
            F.count("*").alias("checked"),
            F.count_if(F.isnull(column)).alias("violations"),
        )
        for column in columns
    ]
    return df.agg(F.array(checks).alias("checks")).select(F.inline("checks"))


def check_uniqueness(name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row counting distinct keys and duplicated keys."""
    key_counts = df.groupBy(*key).agg(F.count("*").alias("rows"))
    return key_counts.agg(
        F.lit(name).alias("check_name"),
        F.count("*").alias("checked"),
        F.count_if(F.col("rows") > 1).alias("violations"),
    )


def check_operational_integrity(read_table: Callable[[Table], DataFrame]) -> DataFrame:
    """Count foreign key and uniqueness violations in the tables returned by ``read_table``."""
    current_versions = read_table(CUSTOMER_VERSIONS).filter("is_current")
    checks = [
        *[
            check_foreign_key(name, read_table(child), read_table(parent), *parent.key)
            for name, (child, parent) in OPERATIONAL_LINKS.items()
        ],
        check_uniqueness("mark_unique", read_table(LEDGER), ["order_id", "fact_type"]),
        check_uniqueness("current_version_unique", current_versions, ["customer_id"]),
    ]
    return reduce(DataFrame.union, checks)


def find_unbalanced_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders marked as paid whose successful payments do not sum to the order total."""
    payment_totals = (
        payments.filter(F.col("status") == PAID)
        .groupBy("order_id")
        .agg(F.count("*").alias("payments"), sum_money("amount").alias("paid"))
    )
    return (
        orders.filter(F.col("payment_status") == PAID)
        .selectExpr("order_id", "restaurant_id", "double(total) AS total")
        .join(payment_totals, "order_id", "left")
        .withColumns(
            {"payments": F.zeroifnull("payments"), "paid": F.zeroifnull("paid")}
        )
        .withColumn("difference", (to_pence("paid") - to_pence("total")) / 100)
        .filter("difference <> 0")
        .selectExpr(
            "*",
            """CASE
                WHEN payments = 0 THEN 'no_payment'
                WHEN difference < 0 THEN 'underpaid'
                ELSE 'overpaid'
            END AS finding""",
        )
    )


def find_changed_orders(envelopes: DataFrame, orders: DataFrame) -> DataFrame:
    """Return stored orders whose status, total or rating differs in their latest valid envelope."""

    def alias_columns(prefix: str) -> list[str]:
        return [
            f"status AS {prefix}_status",
            f"total AS {prefix}_total",
            f"review_rating AS {prefix}_rating",
        ]

    fetches = parse_valid_envelopes(
        envelopes, select_envelope_fields("status", "total", "review_rating")
    )
    latest_fetches = last_per_key(
        fetches.selectExpr("order_id", *FETCH_ORDER, *alias_columns("fetched")),
        ["order_id"],
        FETCH_ORDER,
    )
    pairs = [
        (f"stored_{name}", f"fetched_{name}") for name in ("status", "total", "rating")
    ]
    return (
        orders.selectExpr("order_id", "restaurant_id", *alias_columns("stored"))
        .join(latest_fetches, "order_id")
        .filter(
            " OR ".join(
                f"{stored} IS DISTINCT FROM {fetched}" for stored, fetched in pairs
            )
        )
        .select(
            "order_id", "restaurant_id", *[column for pair in pairs for column in pair]
        )
    )


def checkpoint_lag(checkpoints: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare each restaurant's checkpoint with its latest stored order.

    A checkpoint that is 'behind' or 'missing' causes unnecessary reloads. One that is 'ahead' skips
    orders that were never stored, and must be rewound.
    """
    progress = summarize_progress(orders.filter("creation_date IS NOT NULL"))
    latest_position = F.coalesce("newest", start_position())
    state = (
        F.when(F.isnull("last_order_id"), "missing")
        .when(stored_position() < latest_position, "behind")
        .when(stored_position() > latest_position, "ahead")
        .otherwise("in_step")
    )
    return checkpoints.join(progress, "restaurant_id", "full").select(
        "restaurant_id",
        state.alias("state"),
        "last_order_id",
        "last_order_date",
        F.col("newest.order_id").alias("newest_order_id"),
        F.col("newest.creation_date").alias("newest_order_date"),
    )


def fetch_health(
    envelopes: DataFrame, late_after_hours: int = LATE_AFTER_HOURS
) -> DataFrame:
    """Count total, failed and late fetches and unresolved orders by restaurant and day.

    An order is unresolved if it was never fetched successfully.
    """
    delay = F.col("fetched_at") - F.col("creation_date")
    fetches = parse_envelopes(envelopes, {}).select(
        "fetch_id",
        F.col("requested_by").alias("restaurant_id"),
        truncate_to_day("fetched_at").alias("day"),
        F.col("requested_order_id").alias("order_id"),
        F.isnull("reason").alias("is_usable"),
        (F.isnull("reason") & (delay > hours(late_after_hours))).alias("is_late"),
    )
    fetch_counts = materialize(
        fetches.distinct()
        .groupBy("restaurant_id", "day", "order_id")
        .agg(
            F.count("*").alias("fetches"),
            F.count_if("is_usable").alias("usable"),
            F.count_if("is_late").alias("late"),
        )
    )
    resolved_orders = (
        fetch_counts.filter("usable > 0")
        .selectExpr("order_id", "true AS arrived")
        .distinct()
    )
    return (
        lookup(fetch_counts, resolved_orders, "order_id", ["restaurant_id", "day"])
        .groupBy("restaurant_id", "day")
        .agg(
            F.sum("fetches").alias("fetches"),
            F.expr("sum(fetches - usable) AS failed_fetches"),
            F.count("*").alias("orders"),
            F.count_if(F.isnull("arrived")).alias("unresolved_orders"),
            F.sum("late").alias("late_fetches"),
        )
    )
