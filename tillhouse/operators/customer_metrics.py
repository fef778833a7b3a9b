"""Per-order customer metrics: daily totals and running totals as of each order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import (
    to_pence,
    to_pounds,
    rounded_mean,
    sum_money_over,
    sum_or_zero,
)
from tillhouse.functions.times import (
    days_between_ceil,
    epoch_micros,
    midnight_key,
    days_between_floor,
)
from tillhouse.operators.lookup import HotKeySample, has_hot_keys, hot_key_test, lookup
from tillhouse.operators.ordering import Ordering
from tillhouse.session import fits_broadcast

_CUSTOMER_HOUR_KEY = ["customer_id", "day", "hour"]
_CUSTOMER_TIMESTAMP_KEY = [*_CUSTOMER_HOUR_KEY, "creation_date"]


def customer_order_metrics(
    sales: DataFrame,
    customers: DataFrame | None = None,
    row_filter: Column | str | None = None,
    restaurants: DataFrame | None = None,
) -> DataFrame:
    """Compute metrics per sale. Orders with equal timestamps do not count as prior to each other.

    ``sales`` must contain each customer's full history. ``customers`` has at most one row per id,
    and its other columns are passed through. ``row_filter`` optionally filters the output on
    those columns and ``day``. The columns of ``restaurants`` are joined on ``restaurant_id``.

    Most sales are shuffled once, by customer. A single shared account can heavily skew the data,
    so hot customers are handled separately, without a window over all of their orders.
    """
    predicate = "true" if row_filter is None else row_filter
    restaurant_sample = HotKeySample(sales, "restaurant_id")

    def with_restaurant(df: DataFrame) -> DataFrame:
        if restaurants is None:
            return df
        return lookup(
            df, restaurants, "restaurant_id", "order_id", like=restaurant_sample
        )

    def compute_metrics(df: DataFrame, passthrough_columns: list[str]) -> DataFrame:
        if customers is not None:
            # Use a sort-merge join, since the windows need this shuffle and sort anyway.
            df = df.join(customers.hint("merge"), "customer_id", "left")
        return _select_metrics(
            _with_history_by_customer(df).filter(predicate), passthrough_columns
        )

    customer_columns = (
        [] if customers is None else customers.drop("customer_id").columns
    )
    is_hot = hot_key_test(sales, "customer_id")
    non_hot_sales = (sales if is_hot is None else sales.filter(~is_hot)).filter(
        "customer_id IS NOT NULL"
    )
    if (
        row_filter is None
        and restaurants is not None
        and _should_join_first(restaurants, sales)
    ):
        restaurant_columns = restaurants.drop("restaurant_id").columns
        metrics = compute_metrics(
            with_restaurant(non_hot_sales), customer_columns + restaurant_columns
        )
    else:
        metrics = with_restaurant(compute_metrics(non_hot_sales, customer_columns))
    if is_hot is None:
        return metrics
    history = hot_sales = sales.filter(is_hot)
    if customers is not None:
        hot_sales = history.join(
            F.broadcast(customers.filter(is_hot)), "customer_id", "left"
        )
    hot_metrics = _select_metrics(
        _with_history_by_hour(hot_sales.filter(predicate), history), customer_columns
    )
    return metrics.unionByName(with_restaurant(hot_metrics))


def _should_join_first(restaurants: DataFrame, sales: DataFrame) -> bool:
    """Return whether to join restaurants before computing the metrics.

    Sales are much cheaper to shuffle than metrics, but duplicate restaurant ids would
    double-count them.
    """
    if fits_broadcast(restaurants) or fits_broadcast(sales):
        return False
    return restaurants.groupBy("restaurant_id").count().filter("count > 1").isEmpty()


def _with_history_by_customer(sales: DataFrame) -> DataFrame:
    """Add the customer's daily totals and aggregates over strictly earlier orders to each sale."""
    customer_window = Window.partitionBy("customer_id")
    prior_window = customer_window.orderBy("tick").rangeBetween(
        Window.unboundedPreceding, -1
    )
    day_window = Window.partitionBy("customer_id", "day")
    return sales.withColumn("tick", epoch_micros("creation_date")).withColumns(
        {
            "daily_orders": F.count("*").over(day_window),
            "daily_spend": sum_money_over("total", day_window),
            "points_used": F.zeroifnull(F.sum("used_points").over(day_window)),
            "earlier_orders": F.count("*").over(prior_window),
            "earlier_pence": F.zeroifnull(F.sum(to_pence("total")).over(prior_window)),
            "first_earlier": F.min("creation_date").over(prior_window),
            "last_earlier": F.max("creation_date").over(prior_window),
        }
    )


def _with_history_by_hour(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Add the same aggregates as `_with_history_by_customer`, but tolerate customer skew.

    ``sales`` must consist of whole days of ``history``. History is pre-aggregated by clock hour,
    which bounds the rows per customer, and each order adds only earlier orders from its own hour.
    """
    hours = _aggregate_customer_hours(history)
    join_history = (
        _join_skewed_hourly_history
        if has_hot_keys(_with_hour(history), _CUSTOMER_HOUR_KEY)
        else _join_hourly_history
    )
    return join_history(_with_hour(sales), hours).withColumns(
        {
            "earlier_orders": F.zeroifnull("orders_before")
            + F.zeroifnull("orders_in_hour"),
            "earlier_pence": F.zeroifnull("pence_before")
            + F.zeroifnull("pence_in_hour"),
            "first_earlier": F.coalesce("first_before", "first_in_hour"),
            "last_earlier": F.coalesce("last_in_hour", "last_before"),
        }
    )


def _select_metrics(
    sales_with_history: DataFrame, passthrough_columns: list[str]
) -> DataFrame:
    count = F.expr("earlier_orders + 1")
    spend = to_pounds(F.col("earlier_pence") + to_pence("total"))
    days_since_last = days_between_ceil("last_earlier", "creation_date")
    days_since_first = days_between_floor("first_earlier", "creation_date")
    return sales_with_history.select(
        "order_id",
        "customer_id",
        "restaurant_id",
        "day",
        midnight_key("day").alias("datetime_key"),
        "daily_orders",
        "daily_spend",
        "points_used",
        count.alias("running_order_count"),
        spend.alias("running_total_spend"),
        rounded_mean(spend, count).alias("running_avg_order_value"),
        F.zeroifnull(days_since_last).alias("days_since_last_order"),
        rounded_mean(days_since_first, "earlier_orders").alias("order_frequency_days"),
        *passthrough_columns,
    )


def _with_hour(sales: DataFrame) -> DataFrame:
    return sales.withColumn("hour", F.hour("creation_date"))


def _join_hourly_history(sales: DataFrame, hours: DataFrame) -> DataFrame:
    """Join each sale to ``hours`` and aggregate the strictly earlier orders within its hour."""
    prior_window = (
        Window.partitionBy(_CUSTOMER_HOUR_KEY)
        .orderBy("tick")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        sales.withColumn("tick", epoch_micros("creation_date"))
        .join(hours, _CUSTOMER_HOUR_KEY)
        .withColumns(
            {
                "orders_in_hour": F.count("*").over(prior_window),
                "pence_in_hour": F.sum(to_pence("total")).over(prior_window),
                "last_in_hour": F.max("creation_date").over(prior_window),
            }
        )
    )


def _join_skewed_hourly_history(sales: DataFrame, hours: DataFrame) -> DataFrame:
    """Add the same aggregates as `_join_hourly_history`, splitting each hour into blocks.

    A bulk import can put an unbounded number of orders in a single hour.
    """
    ordering = Ordering(by=_CUSTOMER_HOUR_KEY, order=["creation_date"])
    timestamp_totals = ordering.split(
        sales.groupBy(_CUSTOMER_TIMESTAMP_KEY).agg(
            F.count("*").alias("orders"), F.sum(to_pence("total")).alias("pence")
        )
    )
    running_totals = ordering.running_sums(
        timestamp_totals, all_orders=F.col("orders"), all_pence=F.col("pence")
    )
    prior_totals = ordering.previous(
        running_totals, "creation_date", "last_in_hour"
    ).selectExpr(
        *_CUSTOMER_TIMESTAMP_KEY,
        "all_orders - orders AS orders_in_hour",
        "all_pence - pence AS pence_in_hour",
        "last_in_hour",
    )
    key_sample = HotKeySample(sales, _CUSTOMER_TIMESTAMP_KEY, _CUSTOMER_HOUR_KEY)
    joined = lookup(
        sales, prior_totals, _CUSTOMER_TIMESTAMP_KEY, "order_id", like=key_sample
    )
    return lookup(joined, hours, _CUSTOMER_HOUR_KEY, "order_id", like=key_sample)


def _aggregate_customer_hours(sales: DataFrame) -> DataFrame:
    """Compute daily totals and aggregates over earlier hours for each customer-hour with orders."""
    hours = sales.groupBy(
        "customer_id", "day", F.hour("creation_date").alias("hour")
    ).agg(
        F.count("*").alias("orders"),
        F.sum(to_pence("total")).alias("pence"),
        sum_or_zero("used_points").alias("points"),
        F.min("creation_date").alias("first"),
        F.max("creation_date").alias("last"),
    )
    customer_window = Window.partitionBy("customer_id")
    prior_window = customer_window.orderBy("day", "hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    day_window = customer_window.orderBy("day").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    return hours.select(
        *_CUSTOMER_HOUR_KEY,
        F.col("first").alias("first_in_hour"),
        F.sum("orders").over(prior_window).alias("orders_before"),
        F.sum("pence").over(prior_window).alias("pence_before"),
        F.min("first").over(prior_window).alias("first_before"),
        F.max("last").over(prior_window).alias("last_before"),
        F.sum("orders").over(day_window).alias("daily_orders"),
        to_pounds(F.sum("pence").over(day_window)).alias("daily_spend"),
        F.sum("points").over(day_window).alias("points_used"),
    )
