"""Restaurant, promotion and payment-method dimension members, before surrogate key assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.codes import PAYMENT_METHOD_FLAGS
from tillhouse.functions.orders import has_promotion_id
from tillhouse.operators.lookup import lookup
from tillhouse.tables import DIM_PAYMENT_METHOD


def build_restaurant_members(restaurants: DataFrame) -> DataFrame:
    return restaurants.selectExpr(
        "restaurant_id", "name AS restaurant_name", "true AS is_active"
    )


def build_promotion_members(promotions: DataFrame) -> DataFrame:
    """Build promotion dimension rows, excluding the placeholder for manual discounts."""
    return promotions.filter(has_promotion_id()).withColumnsRenamed(
        {
            "name": "promotion_name",
            "description": "promotion_description",
            "min_sub_total": "min_subtotal",
            "only_first_order": "is_first_order_only",
            "once_per_customer": "is_once_per_customer",
        }
    )


def build_payment_method_members(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Build one row per restaurant and payment method from the earliest payment using it.

    Payments whose order is missing or undated are used only if the method has no other payments.
    """
    method_payments = payments.filter("payment_method_id IS NOT NULL").select(
        *DIM_PAYMENT_METHOD.key,
        "payment_id",
        "order_id",
        "payment_method_name",
        "payment_method_type",
        (F.col("extra_charge") > 0).alias("is_charged"),
    )
    order_dates = orders.select("order_id", "creation_date")
    dated_payments = lookup(
        method_payments,
        order_dates,
        "order_id",
        "payment_id",
        like=payments,
        broadcast=False,
    )
    # Keep the struct small: partial aggregation shuffles one candidate per method from each task.
    sort_keys = [F.isnull("creation_date"), "creation_date", "payment_id"]
    candidate = F.struct(
        *sort_keys, "payment_method_name", "payment_method_type", "is_charged"
    )
    first_payments = (
        dated_payments.groupBy(DIM_PAYMENT_METHOD.key)
        .agg(F.min(candidate).alias("first"))
        .select(*DIM_PAYMENT_METHOD.key, "first.*")
    )
    flags = {
        **{
            name: F.col("payment_method_type").isin(*types)
            for name, types in PAYMENT_METHOD_FLAGS.items()
        },
        "requires_extra_charge": F.col("is_charged"),
    }
    return first_payments.select(
        *DIM_PAYMENT_METHOD.key,
        "payment_method_name",
        "payment_method_type",
        *[F.coalesce(flag, F.lit(False)).alias(name) for name, flag in flags.items()],
    )
