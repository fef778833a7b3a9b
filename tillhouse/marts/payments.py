"""Payment marts: payment method mix and aged receivables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.codes import FAILED, PAID, REFUNDED
from tillhouse.functions.money import safe_divide, sum_money
from tillhouse.functions.orders import filter_sales
from tillhouse.functions.times import truncate_to_day, truncate_to_month
from tillhouse.operators.lookup import lookup

# Age bands for unpaid balances, each mapped to its inclusive upper bound in days.
AGE_BANDS = {"0-7": 7, "8-30": 30, "31-90": 90}
OLDEST_AGE_BAND = "91+"


def monthly_payment_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate payments by restaurant, month and type, with outcomes, surcharges and tips."""
    order_months = filter_sales(orders).select(
        "order_id", "restaurant_id", truncate_to_month("day").alias("month_start")
    )
    status = F.col("status")
    total_payments = F.sum("payments").over(
        Window.partitionBy("restaurant_id", "month_start")
    )
    return (
        lookup(
            payments.drop("restaurant_id"),
            order_months,
            "order_id",
            "payment_id",
            "inner",
        )
        .groupBy("restaurant_id", "month_start", "payment_method_type")
        .agg(
            F.count("*").alias("payments"),
            F.count_if(status == PAID).alias("paid"),
            F.count_if(status == FAILED).alias("failed"),
            F.count_if(status == REFUNDED).alias("refunded"),
            sum_money("amount", where=status == PAID).alias("paid_amount"),
            sum_money("extra_charge", where=status == PAID).alias("extra_charges"),
            sum_money("tip", where=status == PAID).alias("tips"),
        )
        .withColumn("failure_rate", safe_divide("failed", "payments"))
        .withColumn("payment_share", safe_divide("payments", total_payments))
    )


def aged_balances(orders: DataFrame, as_of_date: date) -> DataFrame:
    """Aggregate unpaid balances by restaurant, payment status and age band on ``as_of_date``."""
    age_days = F.date_diff(F.lit(as_of_date), truncate_to_day("creation_date"))
    age_band = F.when(age_days.isNull(), "undated")
    for label, max_days in AGE_BANDS.items():
        age_band = age_band.when(age_days <= max_days, label)
    return (
        orders.filter("total_balance > 0")
        .groupBy(
            "restaurant_id",
            "payment_status",
            age_band.otherwise(OLDEST_AGE_BAND).alias("age_band"),
        )
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            sum_money("total_balance").alias("balance"),
            F.min("creation_date").alias("oldest_order_date"),
        )
    )
