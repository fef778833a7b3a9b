"""Queries that train models on data up to a cutoff and return predictions alongside actuals."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.clusters import behaviour_clusters
from tillhouse.models.customer_outlook import churn_risk, expected_spend
from tillhouse.models.demand import daily_forecast
from tillhouse.models.review_ratings import predicted_ratings
from tillhouse.queries.inputs import cast_money_to_double, read_table
from tillhouse.tables import ORDERS


def customer_churn_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 2, 1)
) -> DataFrame:
    """Predict each customer's probability of not ordering in the three months after the cutoff."""
    return churn_risk(read_table(spark, data_dir, ORDERS), cutoff)


def customer_value_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 2, 1)
) -> DataFrame:
    """Predict each customer's spend in the three months after the cutoff."""
    return cast_money_to_double(
        expected_spend(read_table(spark, data_dir, ORDERS), cutoff)
    )


def restaurant_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 4, 3)
) -> DataFrame:
    """Forecast each active restaurant's daily orders for the four weeks after the cutoff."""
    return daily_forecast(read_table(spark, data_dir, ORDERS), cutoff)


def customer_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by order frequency, order value and delivery usage."""
    return behaviour_clusters(read_table(spark, data_dir, ORDERS))


def review_rating_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 2, 1)
) -> DataFrame:
    """Predict a rating from the text of each review that is unrated or falls after the cutoff."""
    return predicted_ratings(read_table(spark, data_dir, ORDERS), cutoff)
