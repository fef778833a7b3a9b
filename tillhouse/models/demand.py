"""Daily order forecasts per restaurant.

A forecast is the product of the restaurant's trend-adjusted weekly level, its day-of-week share
and a bank holiday factor. Most restaurants have too few orders to estimate trend or seasonality
reliably, so both are shrunk towards the estimates across all restaurants. The full order history
is used, with exponentially decaying weights.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_or_zero
from tillhouse.functions.orders import filter_sales
from tillhouse.operators.holidays import with_holiday_flag, years_between, years_spanned
from tillhouse.operators.restaurant_metrics import RESTAURANT_DAY_KEY
from tillhouse.sources.scratch import materialize

ACTIVE_DAYS = 56
# Per-week decay factors for the fast and slow exponentially weighted means of weekly orders.
# The trend is estimated from the gap between the two means.
FAST_DECAY = 0.5
SLOW_DECAY = 0.8
# Per-week decay for day-of-week seasonality, which changes far more slowly (one-year half-life).
PATTERN_DECAY = 0.987
# Prior weights: the order count at which the observed ratio and its prior are weighted equally.
TREND_PRIOR = 50
WEEKDAY_PRIOR = 100
HOLIDAY_PRIOR = 100


def daily_forecast(orders: DataFrame, cutoff: date, days: int = 28) -> DataFrame:
    """Forecast orders for the ``days`` starting at ``cutoff`` for each recently active restaurant.

    The result also includes actual orders and a seasonal naive baseline that repeats the last week.
    """
    end = cutoff + timedelta(days=days - 1)
    daily_orders = materialize(
        filter_sales(orders)
        .filter(F.col("day") <= end)
        .groupBy(RESTAURANT_DAY_KEY)
        .agg(F.count("*").alias("orders"))
    )
    history = (
        daily_orders.withColumn("days_ago", F.date_diff(F.lit(cutoff), "day"))
        .filter("days_ago > 0")
        .withColumn(
            "faded", F.expr(f"orders * pow({PATTERN_DECAY}, (days_ago - 1) DIV 7)")
        )
    )
    profiles = materialize(_restaurant_demand_profiles(history))

    weekday = F.weekday("day")
    slow_mean = F.col("steady")
    global_trend_ratio = profiles.selectExpr("sum(quick) / sum(steady)").scalar()
    trend = (
        _smoothed_ratio(global_trend_ratio, F.col("quick"), slow_mean, TREND_PRIOR) - 1
    )
    weekly_growth = trend / (_mean_lag_weeks(SLOW_DECAY) - _mean_lag_weeks(FAST_DECAY))
    weeks_ahead = F.date_diff("day", F.lit(cutoff - timedelta(days=4))) / 7
    level = slow_mean * (
        1 + weekly_growth * (_mean_lag_weeks(SLOW_DECAY) + weeks_ahead)
    )
    global_share = F.col("overall.shares")[weekday]
    weekday_orders = F.col("by_weekday")[weekday]
    share = _smoothed_ratio(global_share, weekday_orders, F.col("total"), WEEKDAY_PRIOR)
    holiday_factor = F.expr("if(is_holiday, overall.holiday_factor, 1)")
    return (
        profiles.withColumn("overall", _global_seasonality(history).scalar())
        .withColumn("day", F.explode(F.sequence(F.lit(cutoff), F.lit(end))))
        .transform(
            with_holiday_flag, "day", years_between(orders.sparkSession, cutoff, end)
        )
        .join(daily_orders.filter(F.col("day") >= cutoff), RESTAURANT_DAY_KEY, "left")
        .select(
            *RESTAURANT_DAY_KEY,
            F.zeroifnull("orders").alias("actual_orders"),
            F.col("last_week")[weekday].alias("naive_orders"),
            F.round(F.greatest(level, F.lit(0)) * share * holiday_factor, 6).alias(
                "forecast_orders"
            ),
        )
    )


def _smoothed_ratio(
    prior_ratio: Column | int, numerator: Column, denominator: Column, prior_weight: int
) -> Column:
    """Shrink the observed ratio towards ``prior_ratio``, with ``prior_weight`` as a pseudocount."""
    return (numerator + prior_weight * prior_ratio) / (denominator + prior_weight)


def _mean_lag_weeks(decay: float) -> float:
    """Return an exponentially weighted mean's lag, in weeks, from the middle of the last week."""
    return decay / (1 - decay)


def _weighted_weekly_mean(decay: float) -> Column:
    """Return the exponentially weighted mean of weekly orders since a restaurant's first order."""
    weighted_sum = F.expr(f"sum(orders * pow({decay}, (days_ago - 1) DIV 7))")
    weeks_open = F.expr("(max(days_ago) + 6) DIV 7")
    return weighted_sum * (1 - decay) / (1 - decay**weeks_open)


def _restaurant_demand_profiles(history: DataFrame) -> DataFrame:
    """Compute the fast and slow weekly means and orders by weekday for each active restaurant."""
    weekday_filters = [F.weekday("day") == weekday for weekday in range(7)]
    is_last_week = F.col("days_ago") <= 7
    return (
        history.groupBy("restaurant_id")
        .agg(
            F.min("days_ago").alias("idle_days"),
            F.sum("faded").alias("total"),
            _weighted_weekly_mean(FAST_DECAY).alias("quick"),
            _weighted_weekly_mean(SLOW_DECAY).alias("steady"),
            F.array([sum_or_zero("faded", cond) for cond in weekday_filters]).alias(
                "by_weekday"
            ),
            F.array(
                [sum_or_zero("orders", cond & is_last_week) for cond in weekday_filters]
            ).alias("last_week"),
        )
        .filter(F.col("idle_days") <= ACTIVE_DAYS)
    )


def _global_seasonality(history: DataFrame) -> DataFrame:
    """Return a single struct of weekday order shares and the holiday factor for all restaurants."""
    weekday_totals = (
        history.groupBy("day")
        .agg(F.sum("faded").alias("orders"))
        .transform(with_holiday_flag, "day", years_spanned(history, "day"))
        .groupBy(F.weekday("day").alias("weekday"))
        .agg(
            F.sum("orders").alias("orders"),
            F.expr("sum(if(is_holiday, orders, 0)) AS on_holidays"),
            F.expr("count_if(is_holiday) * avg(if(is_holiday, NULL, orders)) AS usual"),
        )
    )
    shares = [
        F.try_divide(sum_or_zero("orders", F.col("weekday") == day), F.sum("orders"))
        for day in range(7)
    ]
    holiday_orders = sum_or_zero("on_holidays", where=F.col("usual").isNotNull())
    holiday_factor = _smoothed_ratio(
        1, holiday_orders, F.zeroifnull(F.sum("usual")), HOLIDAY_PRIOR
    )
    return weekday_totals.agg(
        F.struct(
            F.array(shares).alias("shares"), holiday_factor.alias("holiday_factor")
        )
    )
