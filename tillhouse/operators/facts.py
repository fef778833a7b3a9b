"""Build order and payment fact rows, with a rejection reason for rows that cannot be loaded.

Both fact tables have one row per business id, so the id also serves as the fact key. This avoids
generating surrogate keys for the largest tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import hour_key
from tillhouse.operators.lookup import HotKeySample, lookup, lookup_each
from tillhouse.operators.merge import first_per_key
from tillhouse.session import fits_broadcast

# Required (non-null) fact columns, and the maximum review length in the order fact.
REQUIRED_ORDER_COLUMNS = (
    "status",
    "delivery_type",
    "order_method",
    "sub_total",
    "total",
)
REQUIRED_PAYMENT_COLUMNS = ("payment_method_id", "sub_total", "amount", "status")
MAX_REVIEW_LENGTH = 1000

_PAYMENT_METHOD_KEY = ["restaurant_id", "payment_method_id"]


def any_null(columns: tuple[str, ...]) -> Column:
    return F.expr(" OR ".join(f"{column} IS NULL" for column in columns))


def order_rejection_reason() -> Column:
    """Return the rejection reason from dimension-independent checks, or null if they pass."""
    return F.when(any_null(REQUIRED_ORDER_COLUMNS), "missing_value").when(
        F.length("review_message") > MAX_REVIEW_LENGTH, "review_too_long"
    )


def first_valid_orders(versions: DataFrame) -> DataFrame:
    """Return each order's first valid version by arrival, or its first version if none is valid."""
    return first_per_key(
        versions, ["order_id"], [order_rejection_reason().isNotNull(), "fetch_id"]
    )


def first_valid_payments(
    versions: DataFrame,
    is_invalid: Column | None = None,
    per: Sequence[str] = ("payment_id",),
) -> DataFrame:
    """Return each payment's first valid version by arrival, or its first version if none is valid.

    Ties within an envelope resolve to the last array element.
    """
    is_invalid = (
        any_null(REQUIRED_PAYMENT_COLUMNS) if is_invalid is None else is_invalid
    )
    sort_keys = [is_invalid, "fetch_id", -F.col("position")]
    return first_per_key(versions, per, sort_keys).drop("position")


def validate_orders(
    orders: DataFrame, restaurants: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join each order to its restaurant and customer, adding a rejection ``reason`` if invalid.

    ``restaurants`` and ``customers`` have one row per id; their other columns are passed through.
    """
    reason = (
        F.when(F.isnull("creation_date"), "no_date")
        .when(F.isnull("_restaurant"), "unknown_restaurant")
        .when(F.isnull("_customer"), "unknown_customer")
        .otherwise(order_rejection_reason())
    )
    dimensions = {
        "customer_id": customers.withColumn("_customer", F.lit(True)),
        "restaurant_id": restaurants.withColumn("_restaurant", F.lit(True)),
    }
    validated = lookup_each(orders, dimensions, "order_id").withColumn("reason", reason)
    return validated.drop("_restaurant", "_customer")


def build_order_facts(validated: DataFrame, promotion_keys: DataFrame) -> DataFrame:
    """Build fact rows for valid orders, treating an unknown promotion as no promotion.

    Orders without a promotion bypass the shuffle, so ``validated`` may be scanned twice.
    """
    valid_orders = validated.filter("reason IS NULL")
    if fits_broadcast(promotion_keys) or fits_broadcast(valid_orders):
        joined = lookup(valid_orders, promotion_keys, "promotion_id", "order_id")
    else:
        with_promotion = valid_orders.filter("promotion_id IS NOT NULL")
        joined = lookup(
            with_promotion, promotion_keys, "promotion_id", "order_id"
        ).unionByName(
            valid_orders.filter("promotion_id IS NULL"), allowMissingColumns=True
        )
    return joined.withColumns(
        {
            "order_key": F.col("order_id"),
            "datetime_key": hour_key("creation_date"),
            "is_promotion_applied": F.col("promotion_key").isNotNull(),
            "order_status": F.col("status"),
            "total_discount": F.col("discount"),
        }
    )


def validate_payments(
    payments: DataFrame, fact_orders: DataFrame, methods: DataFrame | None = None
) -> DataFrame:
    """Join each payment to its order fact's keys, adding a rejection ``reason`` if invalid.

    If ``methods`` is given, the payment method key is joined first, while the rows are narrow.
    """
    key_sample = HotKeySample(payments, "order_id", _PAYMENT_METHOD_KEY)
    payments = payments.withColumn("_incomplete", any_null(REQUIRED_PAYMENT_COLUMNS))
    if methods is not None:
        method_keys = methods.select(*_PAYMENT_METHOD_KEY, "payment_method_key")
        payments = lookup(
            payments, method_keys, _PAYMENT_METHOD_KEY, "payment_id", like=key_sample
        )
    order_keys = fact_orders.select(
        "order_id", "order_key", "datetime_key", "restaurant_key"
    )
    reason = F.when(F.isnull("order_key"), "no_order_fact").when(
        F.col("_incomplete"), "missing_value"
    )
    joined = lookup(
        payments, order_keys, "order_id", "payment_id", like=key_sample, broadcast=False
    )
    return joined.withColumn("reason", reason).drop("_incomplete")


def build_payment_facts(validated: DataFrame) -> DataFrame:
    """Build fact rows for payments that passed validation and matched a payment method."""
    return (
        validated.filter("reason IS NULL AND payment_method_key IS NOT NULL")
        .withColumn("payment_key", F.col("payment_id"))
        .withColumnsRenamed({"amount": "total_amount", "status": "payment_status"})
    )
