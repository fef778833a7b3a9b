"""Reporting queries over the operational tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts import (
    customers,
    estimates,
    payments,
    promotions,
    restaurants,
    sales,
)
from tillhouse.marts.order_report import order_report
from tillhouse.plans.extract import publish_months, read_published
from tillhouse.queries.inputs import (
    LOAD_TIME,
    REPORT_TIME,
    cast_money_to_double,
    read_table,
    create_seeded_warehouse,
)
from tillhouse.sources.scratch import scratch_path
from tillhouse.tables import (
    ADDRESSES,
    CUSTOMERS,
    ORDERS,
    PAYMENTS,
    PROMOTIONS,
    RESTAURANTS,
)


def order_report_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one denormalized row per order, partitioned by month, and read the extract back."""
    path = scratch_path(spark, "order-report")
    publish_months(order_report(partial(read_table, spark, data_dir)), path)
    return cast_money_to_double(read_published(spark, path))


def order_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each restaurant's daily, weekly and monthly sales with the previous period."""
    return cast_money_to_double(sales.sales_trends(read_table(spark, data_dir, ORDERS)))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly sales to quarter, year and grand totals, per restaurant and overall."""
    return cast_money_to_double(sales.sales_rollup(read_table(spark, data_dir, ORDERS)))


def time_intelligence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales per restaurant by day part, peak hour, business hour, weekend and holiday."""
    return cast_money_to_double(
        sales.sales_by_trading_period(read_table(spark, data_dir, ORDERS))
    )


def quarter_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly demand per restaurant in 15-minute slots, for staff and kitchen planning."""
    return cast_money_to_double(
        sales.weekly_demand(read_table(spark, data_dir, ORDERS))
    )


def bank_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """List England's rule-based and observed bank holidays for the years with orders."""
    return sales.holiday_orders(read_table(spark, data_dir, ORDERS))


def holiday_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bank holiday sales per restaurant with the same weekday in the prior four weeks."""
    return cast_money_to_double(
        sales.holiday_uplift(read_table(spark, data_dir, ORDERS))
    )


def restaurant_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank restaurants by revenue, with order volume, order value, busiest hour and rating."""
    read = partial(read_table, spark, data_dir)
    return cast_money_to_double(
        restaurants.performance(read(RESTAURANTS), read(ORDERS))
    )


def restaurant_days_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily sales per restaurant, with zeros on days without orders."""
    return cast_money_to_double(
        restaurants.gap_filled_daily_sales(read_table(spark, data_dir, ORDERS))
    )


def restaurant_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling, month-to-date, year-to-date and prior-year revenue per restaurant-day."""
    return cast_money_to_double(
        restaurants.rolling_revenue(read_table(spark, data_dir, ORDERS))
    )


def delivery_vs_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delivery and pickup orders by restaurant and month."""
    return cast_money_to_double(
        restaurants.delivery_and_pickup(read_table(spark, data_dir, ORDERS))
    )


def delivery_area_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deliveries by restaurant and postal district."""
    read = partial(read_table, spark, data_dir)
    return cast_money_to_double(
        restaurants.delivery_areas(read(ORDERS), read(ADDRESSES))
    )


def review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ratings and written reviews by restaurant and month."""
    return restaurants.monthly_reviews(read_table(spark, data_dir, ORDERS))


def customer_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of customer counts and value by restaurant, segment and age group."""
    read = partial(read_table, spark, data_dir)
    return cast_money_to_double(
        customers.segment_cube(read(CUSTOMERS), read(ORDERS), LOAD_TIME)
    )


def customer_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's monthly activity, cumulative spend and gap between active months."""
    return cast_money_to_double(
        customers.monthly_activity(read_table(spark, data_dir, ORDERS))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention by restaurant and month of first order."""
    return cast_money_to_double(customers.cohorts(read_table(spark, data_dir, ORDERS)))


def customer_segment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that moved a customer to a different segment."""
    return customers.segment_changes(read_table(spark, data_dir, ORDERS))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return cast_money_to_double(
        customers.rfm_scores(read_table(spark, data_dir, ORDERS))
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's top ten customers by spend, with their share of its revenue."""
    read = partial(read_table, spark, data_dir)
    return cast_money_to_double(
        customers.top_customers_by_spend(read(ORDERS), read(CUSTOMERS))
    )


def lapsed_customer_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a win-back audience of lapsed repeat customers and their opted-in channels."""
    read = partial(read_table, spark, data_dir)
    return cast_money_to_double(
        customers.lapsed_audience(read(CUSTOMERS), read(ORDERS), REPORT_TIME)
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts by shared contact details and compute their combined lifetime value."""
    read = partial(read_table, spark, data_dir)
    return cast_money_to_double(
        customers.identity_groups(read(CUSTOMERS), read(ORDERS))
    )


def promotion_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each promotion's usage and cost against the restaurant's non-promotional orders."""
    read = partial(read_table, spark, data_dir)
    return cast_money_to_double(
        promotions.effectiveness(read(ORDERS), read(PROMOTIONS))
    )


def promotion_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize usage by promotion, benefit and discount type across all restaurants."""
    read = partial(read_table, spark, data_dir)
    return cast_money_to_double(
        promotions.usage_by_promotion_type(read(PROMOTIONS), read(ORDERS))
    )


def promotion_rule_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that violate a promotion's minimum-spend, first-order or single-use rule."""
    read = partial(read_table, spark, data_dir)
    return cast_money_to_double(
        promotions.rule_violations(read(ORDERS), read(PROMOTIONS))
    )


def promotion_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the repeat rates of customers acquired with and without a promotion."""
    return cast_money_to_double(
        promotions.repeat_rate(read_table(spark, data_dir, ORDERS))
    )


def payment_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's monthly payment type mix, with outcomes, surcharges and tips."""
    read = partial(read_table, spark, data_dir)
    return cast_money_to_double(
        payments.monthly_payment_mix(read(PAYMENTS), read(ORDERS))
    )


def outstanding_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each restaurant's unpaid balances by payment status and age."""
    orders = read_table(spark, data_dir, ORDERS)
    return cast_money_to_double(payments.aged_balances(orders, REPORT_TIME.date()))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily customer sketches and estimate active customers over 1, 7 and 30 days."""
    sketches = estimates.daily_sketches(read_table(spark, data_dir, ORDERS))
    stored_sketches = create_seeded_warehouse(spark, data_dir).upsert(
        estimates.CUSTOMER_SKETCHES, sketches
    )
    return estimates.active_customers(stored_sketches)


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper order value percentiles per restaurant and month, and overall."""
    return estimates.order_value_percentiles(read_table(spark, data_dir, ORDERS))
