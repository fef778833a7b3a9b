"""Customer dimension: lifetime metrics and slowly changing dimension (SCD) merge operations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.customers import age_group, customer_segment
from tillhouse.functions.money import rounded_mean, sum_money
from tillhouse.functions.times import timestamp_literal, days_between_floor
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ordering import with_surrogate_keys
from tillhouse.tables import CONTACT_DETAILS, TIMESTAMP

# Columns preserved when a version's attributes are overwritten.
VERSION_IDENTITY_COLUMNS = [
    "customer_key",
    "customer_id",
    "restaurant_id",
    "effective_date",
    "expiration_date",
    "is_current",
]


def lifetime_metrics(orders: DataFrame) -> DataFrame:
    """Aggregate order count, total value and first/last order dates per customer with orders."""
    return orders.groupBy("customer_id").agg(
        F.count("*").alias("lifetime_order_count"),
        sum_money("total").alias("lifetime_order_value"),
        F.min("creation_date").alias("first_order_date"),
        F.max("creation_date").alias("last_order_date"),
    )


def customer_profiles(
    customers: DataFrame, orders: DataFrame, now: datetime
) -> DataFrame:
    """Enrich customer contact details with lifetime metrics, age group, tenure and segment."""
    order_count = F.zeroifnull("lifetime_order_count")
    order_value = F.zeroifnull("lifetime_order_value")
    tenure = days_between_floor("first_order_date", "last_order_date")
    return (
        customers.select("customer_id", "restaurant_id", *CONTACT_DETAILS)
        .join(lifetime_metrics(orders), "customer_id", "left")
        .withColumns(
            {
                "lifetime_order_count": order_count,
                "lifetime_order_value": order_value,
                "average_order_value": rounded_mean(order_value, order_count),
                "age_group": age_group("birth_date", now),
                "customer_tenure_days": F.zeroifnull(tenure),
                "customer_segment": customer_segment(order_count, order_value),
            }
        )
    )


def current_keys(versions: DataFrame) -> DataFrame:
    """Return each customer's current surrogate key, taking the maximum if several are current."""
    current = versions.filter("is_current")
    return current.groupBy("customer_id").agg(
        F.max("customer_key").alias("customer_key")
    )


def assign_keys(customers: DataFrame, versions: DataFrame) -> DataFrame:
    """Reuse each customer's current key, or assign a new one above the maximum in ``versions``."""
    customer_ids = customers.select("customer_id")
    existing_keys = current_keys(versions)
    new_customers = with_surrogate_keys(
        customer_ids.join(existing_keys, "customer_id", "anti"),
        "customer_key",
        ["customer_id"],
        versions,
    )
    existing_customers = customer_ids.join(existing_keys, "customer_id").withColumn(
        "is_new", F.lit(False)
    )
    return existing_customers.unionByName(
        new_customers.withColumn("is_new", F.lit(True))
    )


def open_new_versions(
    customers: DataFrame, versions: DataFrame, now: datetime
) -> DataFrame:
    """Open a version effective ``now``, with no key yet, for customers without a current one."""
    return customers.join(current_keys(versions), "customer_id", "anti").withColumns(
        {
            "effective_date": timestamp_literal(now),
            "expiration_date": F.lit(None).cast(TIMESTAMP),
            "is_current": F.lit(True),
        }
    )


def close_outdated_versions(
    customers: DataFrame, versions: DataFrame, now: datetime
) -> DataFrame:
    """Return the customers' outdated or duplicate current versions, expired as of ``now``."""
    details = F.struct(*CONTACT_DETAILS)
    latest_keys = current_keys(versions).withColumnRenamed("customer_key", "newest_key")
    incoming = customers.select("customer_id", details.alias("wanted")).join(
        latest_keys, "customer_id"
    )
    is_up_to_date = (F.col("customer_key") == F.col("newest_key")) & details.eqNullSafe(
        F.col("wanted")
    )
    return (
        lookup(
            versions.filter("is_current"),
            incoming,
            "customer_id",
            "customer_key",
            "inner",
        )
        .filter(~is_up_to_date)
        .drop("wanted", "newest_key")
        .withColumns(
            {"expiration_date": timestamp_literal(now), "is_current": F.lit(False)}
        )
    )


def current_identities(
    stored_versions: DataFrame, new_versions: DataFrame
) -> DataFrame:
    """Return the identity columns of all current versions, both stored and newly opened."""
    return (
        stored_versions.filter("is_current")
        .select(VERSION_IDENTITY_COLUMNS)
        .unionByName(new_versions)
    )


def overwrite_current_versions(
    stored_versions: DataFrame, identities: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Join `current_identities` rows to their new attributes, for the customers in ``profiles``.

    ``stored_versions`` is only sampled, to detect hot keys (customers with many versions).
    """
    attributes = profiles.drop("restaurant_id")
    return lookup(
        identities,
        attributes,
        "customer_id",
        "customer_key",
        "inner",
        like=stored_versions,
    )
