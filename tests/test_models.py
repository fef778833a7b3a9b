"""Test that models beat baselines on a holdout period, avoid leakage, and handle sparse data."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, order, values
from tillhouse.models.clusters import behaviour_clusters
from tillhouse.models.customer_outlook import churn_risk, expected_spend
from tillhouse.models.demand import daily_forecast
from tillhouse.models.review_ratings import predicted_ratings
from tillhouse.queries import predictions
from tillhouse.queries.inputs import read_table
from tillhouse.tables import ORDERS

CUTOFF = date(2025, 2, 1)
BEFORE = datetime(2025, 1, 20)
AFTER = datetime(2025, 2, 10)

# Each entry holds a model, its training cutoff, and its key and prediction columns.
MODELS = [
    (churn_risk, CUTOFF, ["customer_id", "churn_probability"]),
    (expected_spend, CUTOFF, ["customer_id", "predicted_spend"]),
    (daily_forecast, CUTOFF, ["restaurant_id", "day", "forecast_orders"]),
    (predicted_ratings, datetime(2025, 2, 1), ["order_id", "predicted_rating"]),
]


@pytest.fixture(params=["small_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (~labels).sum()
    )


def root_mean_square(errors: pd.Series) -> float:
    return float(np.sqrt((errors**2).mean()))


def test_churn_matches_recency_baseline_auc_and_is_calibrated(spark, data_dir):
    result = predictions.customer_churn_model(spark, data_dir).toPandas()
    probability = result.churn_probability
    churned = result.churned
    assert probability.between(0, 1).all()
    assert roc_auc(probability, churned) >= roc_auc(result.recency_days, churned) - 0.01
    assert root_mean_square(probability - churned) < 0.9 * churned.std(ddof=0)


def test_expected_spend_beats_previous_period_baseline(spark, data_dir):
    result = predictions.customer_value_model(spark, data_dir).toPandas()
    predicted = result.predicted_spend
    actual = result.actual_spend
    assert (predicted >= 0).all()
    assert (predicted - actual).abs().mean() < (
        result.previous_spend - actual
    ).abs().mean()
    assert 0.75 < predicted.sum() / actual.sum() < 1.25


def test_outcomes_respect_window_boundaries_around_cutoff(spark):
    epsilon = timedelta(microseconds=1)
    start = datetime(2024, 11, 1)
    cutoff = datetime(2025, 2, 1)
    end = datetime(2025, 5, 1)
    timestamps = [start - epsilon, start, cutoff - epsilon, cutoff, end - epsilon, end]
    rows = [order(i, ts, str(2**i)) for i, ts in enumerate(timestamps)]
    rows += [
        order(7, start, customer_id=2),
        order(8, end, customer_id=2),
        order(9, cutoff, customer_id=3),
    ]
    orders = make_df(spark, ORDERS, rows)
    assert values(churn_risk(orders, CUTOFF).drop("churn_probability")) == [
        (1, 1, False),
        (2, 92, True),
    ]
    assert values(expected_spend(orders, CUTOFF).drop("predicted_spend")) == [
        (1, 6, 24),
        (2, 10, 0),
    ]


def test_demand_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    result = predictions.restaurant_demand_forecast(spark, data_dir).toPandas()
    assert (result.groupby("restaurant_id").day.nunique() == 28).all()
    assert (result.forecast_orders >= 0).all()
    rmse = root_mean_square(result.forecast_orders - result.actual_orders)
    assert rmse <= 0.9 * root_mean_square(result.naive_orders - result.actual_orders)


def test_forecast_includes_actual_and_naive_orders_for_active_restaurants(spark):
    timestamps = [
        datetime(2025, 1, 25),
        datetime(2025, 1, 25, 23),
        datetime(2025, 1, 24),
        datetime(2025, 2, 2),
    ]
    orders = [order(i, ts) for i, ts in enumerate(timestamps)]
    orders += [
        order(8, datetime(2024, 12, 7), restaurant_id=2),
        order(9, datetime(2024, 12, 6), restaurant_id=3),
    ]
    result = daily_forecast(make_df(spark, ORDERS, orders), CUTOFF, days=2)
    assert values(result, "restaurant_id", "day", "actual_orders", "naive_orders") == [
        (1, date(2025, 2, 1), 0, 2),
        (1, date(2025, 2, 2), 1, 0),
        (2, date(2025, 2, 1), 0, 0),
        (2, date(2025, 2, 2), 0, 0),
    ]


def test_clusters_are_compact(spark, data_dir):
    result = predictions.customer_behaviour_clusters(spark, data_dir).toPandas()
    points = np.c_[
        np.log(result.orders),
        np.log1p(result.avg_order_value.clip(0)),
        result.delivery_share,
    ]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(result.cluster_id) == set(range(5))
    centroids = np.array(
        [points[result.cluster_id == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.cluster_id).mean() >= 0.97
    assert ((points - centroids[result.cluster_id]) ** 2).sum() <= 0.4 * (
        points**2
    ).sum()


def test_review_rating_model_beats_mean_baseline(spark, small_data):
    result = predictions.review_rating_model(spark, small_data).toPandas()
    assert result.predicted_rating.between(1, 5).all()
    rated = result.dropna()
    assert root_mean_square(
        rated.predicted_rating - rated.actual_rating
    ) <= 0.8 * rated.actual_rating.std(ddof=0)


def test_review_rating_model_handles_long_text_unicode_and_mixed_case(spark):
    # The reviews are synthetic.
    train_reviews = [("Lovely", 5), ("好吃 😋", 5), ("awful", 1), ("ужасно", 1)] * 5
    test_reviews = [
        "lovely",
        "LOVELY",
        "很好吃",
        "ужасно",
        ". " * 4000 + "awful",
        "...",
        " \n",
    ]
    orders = [
        order(-1 - i, BEFORE, review_message=text, review_rating=rating)
        for i, (text, rating) in enumerate(train_reviews)
    ]
    orders += [
        order(i, None, review_message=text) for i, text in enumerate(test_reviews)
    ]
    ratings = dict(
        values(
            predicted_ratings(make_df(spark, ORDERS, orders), AFTER),
            "order_id",
            "predicted_rating",
        )
    )
    assert list(ratings) == [0, 1, 2, 3, 4, 5]
    assert ratings[0] == ratings[1] > 4 and ratings[2] > 4
    assert ratings[3] < 2 and ratings[4] < 2 < ratings[5] < 4


@pytest.mark.parametrize("model, cutoff, columns", MODELS)
def test_orders_after_cutoff_do_not_leak_into_predictions(
    spark, small_data, model, cutoff, columns
):
    orders = read_table(spark, small_data, ORDERS)
    is_holdout = F.col("creation_date").cast("date") >= CUTOFF
    overrides = {"total": 1, "review_rating": 1, "customer_id": 1, "restaurant_id": 1}
    modified_orders = orders.withColumns(
        {
            name: F.when(is_holdout, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )
    assert values(model(modified_orders, cutoff), *columns) == values(
        model(orders, cutoff), *columns
    )


@pytest.mark.parametrize("model, cutoff, columns", MODELS)
def test_model_predicts_without_usable_training_data(spark, model, cutoff, columns):
    orders = [
        order(1, BEFORE, "-5.00"),
        order(2, AFTER, review_message="fine"),
        order(3, None, None),
    ]
    result = values(model(make_df(spark, ORDERS, orders), cutoff), columns[-1])
    assert result and all(0 <= prediction <= 5 for (prediction,) in result)
    assert model(make_df(spark, ORDERS, []), cutoff).isEmpty()


def test_customers_with_identical_features_share_a_cluster(spark):
    orders = [order(i, customer_id=i) for i in range(9)] + [
        order(9, total="-3.00", customer_id=9)
    ]
    result = values(
        behaviour_clusters(make_df(spark, ORDERS, orders)), "customer_id", "cluster_id"
    )
    assert [cluster for _, cluster in result] == [1] * 9 + [0]
    assert behaviour_clusters(make_df(spark, ORDERS, [])).isEmpty()


def test_forecast_trains_on_full_order_history(spark):
    monday = datetime(2025, 3, 3)
    recent_orders = [order(day, monday - timedelta(days=day)) for day in range(1, 15)]
    old_orders = [order(100 + i, monday - timedelta(weeks=150)) for i in range(200)]
    forecast = daily_forecast(
        make_df(spark, ORDERS, recent_orders + old_orders), monday.date(), days=2
    )
    (_, monday_forecast), (_, tuesday_forecast) = values(
        forecast, "day", "forecast_orders"
    )
    assert monday_forecast > 5 * tuesday_forecast


def test_distinct_points_in_two_dense_groups_leave_no_empty_clusters(spark):
    rows = [
        order(i, total=f"{100 + 90_000 * (i % 2) + i / 100:.2f}", customer_id=i)
        for i in range(600)
    ]
    result = (
        behaviour_clusters(make_df(spark, ORDERS, rows)).select("cluster_id").distinct()
    )
    assert values(result) == [(cluster,) for cluster in range(5)]
