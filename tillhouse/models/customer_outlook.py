"""Customer churn and spend predictions for the coming months.

Both models train on point-in-time snapshots at several earlier dates, with features as of each
date and labels from the following months. To prevent leakage, orders on or after the cutoff never
influence a prediction.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide, sum_money
from tillhouse.functions.orders import filter_sales
from tillhouse.sources.scratch import materialize

# Counts are capped so that an outlier, such as a shared counter account, is treated as a very
# frequent customer and does not skew the fit.
FEATURES = (
    "log1p(recency_days)",
    "log1p(days_known)",
    "ln(least(orders, 200))",
    "log1p(least(orders_last_month, 20))",
    "log1p(least(previous_orders, 50))",
    "log1p(least(orders_last_half_year, 100))",
    "log1p(least(recency_days * orders / (days_known - recency_days + 30), 100))",
)
L2_PENALTY = 0.001
TRAINING_SNAPSHOTS = 3


def churn_risk(orders: DataFrame, cutoff: date, months: int = 3) -> DataFrame:
    """Predict each customer's probability of placing no order within ``months`` from ``cutoff``."""
    examples = materialize(_build_training_examples(orders, cutoff, months)).withColumn(
        "label", F.expr("double(actual_orders = 0)")
    )
    total_count, churned_count = examples.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if 0 < churned_count < total_count:
        probability = 1 / (
            1 + F.exp(-_fit_linear_predictor(examples, "binomial", offset=F.lit(0.0)))
        )
    else:
        probability = F.lit((churned_count + 1) / (total_count + 2))
    return _build_snapshots(
        filter_sales(orders).withColumn("cutoff", F.lit(cutoff)), months
    ).select(
        "customer_id",
        "recency_days",
        F.expr("actual_orders = 0 AS churned"),
        probability.alias("churn_probability"),
    )


def expected_spend(orders: DataFrame, cutoff: date, months: int = 3) -> DataFrame:
    """Predict each customer's spend over the ``months`` starting at ``cutoff``.

    A Poisson model predicts the order count, using recent orders as the offset. The count is
    multiplied by the customer's average order value, shrunk towards the mean across customers with
    a prior weight of one order.
    """
    examples = materialize(_build_training_examples(orders, cutoff, months)).withColumn(
        "label", F.expr("double(actual_orders)")
    )
    retained_count, prior_mean = examples.agg(
        F.expr("count_if(label > 0)"), F.avg(safe_divide("spend", "orders"))
    ).first()
    if retained_count:
        predicted_orders = F.exp(
            _fit_linear_predictor(
                examples, "poisson", offset=F.log1p("previous_orders")
            )
        )
        predicted_spend = predicted_orders * safe_divide(
            F.col("spend") + round(prior_mean, 2), F.col("orders") + 1
        )
    else:
        predicted_spend = F.col("previous_spend")
    return _build_snapshots(
        filter_sales(orders).withColumn("cutoff", F.lit(cutoff)), months
    ).select(
        "customer_id",
        "previous_spend",
        "actual_spend",
        F.greatest(predicted_spend, F.lit(0.0)).alias("predicted_spend"),
    )


def _build_snapshots(sales: DataFrame, months: int) -> DataFrame:
    """Aggregate history and outcomes per ``cutoff`` for each customer who ordered before it."""
    day, cutoff = F.col("day"), F.col("cutoff")
    days_ago = F.date_diff(cutoff, day)
    is_before_cutoff = day < cutoff
    in_previous_period = is_before_cutoff & (day >= F.add_months(cutoff, -months))
    return (
        sales.filter(day < F.add_months(cutoff, months))
        .groupBy("customer_id", "cutoff")
        .agg(
            F.min(F.when(is_before_cutoff, days_ago)).alias("recency_days"),
            F.max(days_ago).alias("days_known"),
            F.count_if(is_before_cutoff).alias("orders"),
            F.count_if(days_ago.between(1, 30)).alias("orders_last_month"),
            F.count_if(days_ago.between(1, 183)).alias("orders_last_half_year"),
            F.count_if(in_previous_period).alias("previous_orders"),
            F.count_if(~is_before_cutoff).alias("actual_orders"),
            sum_money("total", where=is_before_cutoff).alias("spend"),
            sum_money("total", where=in_previous_period).alias("previous_spend"),
            sum_money("total", where=~is_before_cutoff).alias("actual_spend"),
        )
        .filter("orders > 0")
    )


def _build_training_examples(orders: DataFrame, cutoff: date, months: int) -> DataFrame:
    """Build monthly training snapshots. The latest snapshot's label window ends at the cutoff."""
    snapshot_dates = [
        F.add_months(F.lit(cutoff), -months - lag) for lag in range(TRAINING_SNAPSHOTS)
    ]
    history = filter_sales(orders).filter(F.col("day") < cutoff)
    return _build_snapshots(
        history.withColumn("cutoff", F.explode(F.array(snapshot_dates))), months
    )


def _fit_linear_predictor(examples: DataFrame, family: str, offset: Column) -> Column:
    """Fit a GLM for ``label`` and return its linear predictor as a column expression."""
    features = [F.expr(feature) for feature in FEATURES]
    training = examples.select(
        "label",
        offset.alias("offset"),
        array_to_vector(F.array(*features)).alias("features"),
    )
    model = GeneralizedLinearRegression(
        family=family, offsetCol="offset", regParam=L2_PENALTY, tol=1e-3
    ).fit(training)
    # Round the coefficients for reproducibility: their last digits depend on summation order.
    terms = [
        feature * round(float(weight), 6)
        for feature, weight in zip(features, model.coefficients)
    ]
    return sum(terms, offset + round(model.intercept, 6))
