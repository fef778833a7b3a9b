"""Login health of order service accounts, and the restaurants they can access."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.logins import parse_logins


def account_health(accounts: DataFrame, logins: DataFrame) -> DataFrame:
    """Return login and failure counts, latest outcome and latest successful session per account.

    ``is_misfiled`` is true if that session's restaurant differs from the one on the account record.
    """
    is_success = F.col("outcome") == "ok"
    sort_key = F.struct("requested_at", "login_id")
    session = F.struct("requested_at", "company_id", "restaurant_id", "restaurant_name")
    login_stats = (
        parse_logins(logins)
        .groupBy("account_id")
        .agg(
            F.count("*").alias("logins"),
            F.count_if(~is_success).alias("failed_logins"),
            F.max_by("outcome", sort_key).alias("last_outcome"),
            F.max_by(session, F.when(is_success, sort_key)).alias("session"),
        )
    )
    return accounts.join(login_stats, "account_id", "left").selectExpr(
        "account_id",
        "active",
        "restaurant_id AS noted_restaurant_id",
        "zeroifnull(logins) AS logins",
        "zeroifnull(failed_logins) AS failed_logins",
        "coalesce(last_outcome, 'never_tried') AS last_outcome",
        "session.requested_at AS last_success_at",
        "session.company_id",
        "session.restaurant_id",
        "session.restaurant_name",
        "coalesce(restaurant_id <> session.restaurant_id, false) AS is_misfiled",
    )


def restaurant_access(restaurants: DataFrame, health: DataFrame) -> DataFrame:
    """Return the active account count and polling account per stored or referenced restaurant.

    An account maps to the restaurant last reported by the service, which overrides the account
    record. ``access`` is 'working' if any active account's latest login succeeded, otherwise
    'failing' or 'no_account'.
    """
    last_login_ok = F.col("last_outcome") == "ok"
    accounts_by_restaurant = (
        health.filter("active")
        .groupBy(
            F.coalesce("restaurant_id", "noted_restaurant_id").alias("restaurant_id")
        )
        .agg(
            F.count("*").alias("accounts"),
            F.max_by(
                "account_id",
                F.when(last_login_ok, F.struct("last_success_at", "account_id")),
            ).alias("account_id"),
        )
        .dropna(subset="restaurant_id")
    )
    stored_restaurants = restaurants.selectExpr("restaurant_id", "true AS is_stored")
    return stored_restaurants.join(
        accounts_by_restaurant, "restaurant_id", "full"
    ).selectExpr(
        "restaurant_id",
        "is_stored IS NOT NULL AS is_stored",
        "zeroifnull(accounts) AS accounts",
        "account_id",
        """CASE
            WHEN account_id IS NOT NULL THEN 'working'
            WHEN accounts > 0 THEN 'failing'
            ELSE 'no_account'
        END AS access""",
    )
