"""Customer marts: segmentation, lifetime value, retention and identity resolution."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.customers import (
    customer_segment,
    is_email,
    is_mobile,
    normalize_email,
    normalize_mobile,
)
from tillhouse.functions.money import (
    to_pence,
    to_pounds,
    safe_divide,
    sum_money,
    sum_money_over,
    sum_or_zero,
)
from tillhouse.functions.orders import has_promotion_id, filter_sales
from tillhouse.functions.times import timestamp_literal, month_index, truncate_to_month
from tillhouse.operators.components import connected_components
from tillhouse.operators.customer_dimension import customer_profiles, lifetime_metrics
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ordering import Ordering, count_rows_below
from tillhouse.sources.scratch import materialize


def segment_cube(customers: DataFrame, orders: DataFrame, now: datetime) -> DataFrame:
    """Aggregate customers and value by home restaurant, segment and age group, with subtotals."""
    dimensions = ["restaurant_id", "customer_segment", "age_group"]
    base_aggregates = (
        customer_profiles(customers, orders, now)
        .groupBy(dimensions)
        .agg(
            F.count("*").alias("customers"),
            F.sum("lifetime_order_count").alias("orders"),
            sum_money("lifetime_order_value").alias("lifetime_value"),
        )
    )
    return base_aggregates.cube(dimensions).agg(
        F.sum("customers").alias("customers"),
        F.sum("orders").alias("orders"),
        sum_money("lifetime_value").alias("lifetime_value"),
    )


def monthly_activity(orders: DataFrame) -> DataFrame:
    """Return each customer's active months, with cumulative spend and months since last active."""
    monthly_totals = (
        filter_sales(orders)
        .groupBy("customer_id", truncate_to_month("day").alias("month_start"))
        .agg(
            F.count("*").alias("orders"),
            # Count distinct days with a day-of-month bitmap to avoid a second shuffle.
            F.expr(
                "bigint(bit_count(bit_or(shiftleft(1L, dayofmonth(day))))) AS active_days"
            ),
            sum_money("total").alias("spend"),
            safe_divide(sum_money("total"), F.count("*")).alias("avg_order_value"),
            sum_or_zero("used_points").alias("points_used"),
            F.count_if(has_promotion_id()).alias("promotion_orders"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month_start")
    month = month_index("month_start")
    return monthly_totals.withColumns(
        {
            "cumulative_spend": sum_money_over("spend", customer_window),
            "months_since_previous": month - F.lag(month).over(customer_window),
        }
    )


def cohorts(orders: DataFrame) -> DataFrame:
    """Compute monthly retention per restaurant, with cohorts defined by first order month."""
    customer_key = ["restaurant_id", "customer_id"]
    cohort_key = ["restaurant_id", "cohort_month"]
    months_since = month_index("month_start") - month_index("cohort_month")
    return (
        filter_sales(orders)
        .groupBy(*customer_key, truncate_to_month("day").alias("month_start"))
        .agg(sum_money("total").alias("spend"))
        .withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy(customer_key))
        )
        .groupBy(*cohort_key, months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"), sum_money("spend").alias("revenue")
        )
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy(cohort_key)),
        )
        .select(
            *cohort_key, "months_since", "cohort_size", "active_customers", "revenue"
        )
        .withColumn("retention", safe_divide("active_customers", "cohort_size"))
    )


def segment_changes(orders: DataFrame) -> DataFrame:
    """Return the orders that moved a customer from one segment to another."""
    ordering = Ordering(by=["customer_id"], order=["creation_date", "order_id"])
    sales = filter_sales(orders).select(
        "order_id", "customer_id", "creation_date", "total"
    )
    running_totals = ordering.running_sums(
        ordering.split(sales), order_number=F.lit(1), spent=to_pence("total")
    )
    prior_spend = to_pounds(F.col("spent") - to_pence("total"))
    return running_totals.select(
        "order_id",
        "customer_id",
        "creation_date",
        "order_number",
        customer_segment(F.expr("order_number - 1"), prior_spend).alias("from_segment"),
        customer_segment("order_number", to_pounds("spent")).alias("to_segment"),
    ).filter("from_segment <> to_segment")


def rfm_scores(orders: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each customer's recency, frequency and monetary value (RFM) by percentile rank."""
    customer_metrics = materialize(
        filter_sales(orders)
        .groupBy("customer_id")
        .agg(
            F.unix_date(F.max("day")).alias("last_day"),
            F.count("*").alias("frequency"),
            sum_money("total").alias("monetary"),
        )
    )
    customer_count, latest_day = customer_metrics.agg(
        F.count("*"), F.max("last_day")
    ).first()
    measures = {"r_score": "last_day", "f_score": "frequency", "m_score": "monetary"}
    measure_values = customer_metrics.unpivot(
        [], list(measures.values()), "measure", "value"
    )
    # Compute a few thresholds per measure to avoid three joins on skewed values.
    threshold_exprs = [
        F.expr(
            f"min(value) FILTER (WHERE measure = '{measure}'"
            f" AND {num_buckets} * below >= {bucket * customer_count}) AS {measure}_{bucket}"
        )
        for measure in measures.values()
        for bucket in range(1, num_buckets)
    ]
    thresholds = count_rows_below(measure_values, "value", by=["measure"]).agg(
        F.struct(threshold_exprs)
    )

    def compute_score(measure: str) -> Column:
        threshold_flags = [
            F.expr(f"if({measure} >= starts.{measure}_{bucket}, 1, 0)")
            for bucket in range(1, num_buckets)
        ]
        return sum(threshold_flags, F.lit(1))

    return customer_metrics.withColumn("starts", thresholds.scalar()).select(
        "customer_id",
        (F.lit(latest_day) - F.col("last_day")).alias("recency_days"),
        "frequency",
        "monetary",
        *[compute_score(measure).alias(name) for name, measure in measures.items()],
    )


def top_customers_by_spend(
    orders: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each restaurant's ``top_n`` customers by spend, with their share of its revenue."""
    customer_spend = (
        filter_sales(orders)
        .groupBy("restaurant_id", "customer_id")
        .agg(F.count("*").alias("orders"), sum_money("total").alias("spend"))
    )
    revenue = (
        filter_sales(orders)
        .groupBy("restaurant_id")
        .agg(sum_money("total").alias("revenue"))
    )
    customer_names = customers.select("customer_id", "full_name")
    rank_window = Window.partitionBy("restaurant_id").orderBy(
        F.desc("spend"), "customer_id"
    )
    # Spark pushes the rank limit down before the shuffle, so each restaurant's window receives
    # only the top N rows from each task.
    return (
        customer_spend.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(revenue, "restaurant_id")
        .transform(lookup, customer_names, "customer_id", "restaurant_id", like=orders)
        .withColumn("revenue_share", safe_divide("spend", "revenue"))
        .select(
            "restaurant_id",
            "place",
            "customer_id",
            "full_name",
            "orders",
            "spend",
            "revenue_share",
        )
    )


def lapsed_audience(
    customers: DataFrame,
    orders: DataFrame,
    now: datetime,
    inactive_days: int = 90,
    min_orders: int = 3,
) -> DataFrame:
    """Return lapsed repeat customers, with one row per opted-in marketing channel."""
    lapsed_customers = lifetime_metrics(filter_sales(orders)).filter(
        (F.col("lifetime_order_count") >= min_orders)
        & (
            F.col("last_order_date")
            < timestamp_literal(now - timedelta(days=inactive_days))
        )
    )
    is_email_eligible = F.col("is_email_marketing_allowed") & is_email("email")
    is_sms_eligible = F.col("is_sms_marketing_allowed") & is_mobile("mobile")
    contacts = customers.select(
        "customer_id",
        "restaurant_id",
        F.when(is_email_eligible, F.trim("email")).alias("email"),
        F.when(is_sms_eligible, F.trim("mobile")).alias("sms"),
    )
    return (
        contacts.join(lapsed_customers, "customer_id")
        .selectExpr(
            "customer_id",
            "stack(2, 'email', email, 'sms', sms) AS (channel, contact)",
            "restaurant_id",
            "lifetime_order_count AS orders",
            "lifetime_order_value AS spend",
            "last_order_date",
        )
        .filter("contact IS NOT NULL")
    )


def identity_groups(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by shared email addresses or mobile numbers."""
    contact = F.explode(
        F.array(normalize_email("email"), normalize_mobile("mobile"))
    ).alias("contact")
    contacts = customers.select("customer_id", contact).filter("contact IS NOT NULL")
    # Edges to each contact's lowest customer_id give the same components as all pairwise edges.
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(
            F.min("customer_id").alias("first_account"), F.count("*").alias("accounts")
        )
        .filter("accounts > 1")
    )
    edges = lookup(contacts, shared_contacts, "contact", "customer_id", "inner").drop(
        "contact", "accounts"
    )
    components = connected_components(edges).toDF("customer_id", "group_id")
    members = customers.join(components, "customer_id", "left").selectExpr(
        "customer_id", "coalesce(group_id, customer_id) AS group_id"
    )
    group_metrics = (
        members.join(lifetime_metrics(orders), "customer_id", "left")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("group_size"),
            sum_or_zero("lifetime_order_count").alias("group_orders"),
            sum_money("lifetime_order_value").alias("group_value"),
        )
    )
    enriched_members = lookup(
        members, group_metrics, "group_id", "customer_id", like=components
    )
    return enriched_members.select("customer_id", *group_metrics.columns)
