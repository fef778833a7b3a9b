"""Name, primary key and schema definitions for every stored table. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

ID = "bigint"
COUNT = "bigint"
INT = "int"
DOUBLE = "double"
MONEY = "decimal(18,2)"
MONEY_SUM = "double"
STRING = "string"
BOOLEAN = "boolean"
DATE = "date"
TIMESTAMP = "timestamp_ntz"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, primary key columns and the Spark type of each column.

    ``lookups`` are additional columns that loads filter on; the file layout is optimized for them.
    """

    name: str
    key: list[str]
    columns: Mapping[str, str]
    lookups: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df`` in schema order, cast to their declared types."""
        return df.selectExpr(
            *[
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            ]
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema, built so the optimizer can prune joins."""
        null_columns = ", ".join(
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in self.columns.items()
        )
        return spark.sql(f"SELECT {null_columns} WHERE false")


# Raw responses from the order service.

ENVELOPES = Table(
    "order_envelopes",
    ["fetch_id"],
    {
        "fetch_id": ID,
        "restaurant_id": ID,
        "order_id": ID,
        "fetched_at": TIMESTAMP,
        "body": STRING,
    },
)
PAGES = Table(
    "order_pages",
    ["page_id"],
    {
        "page_id": ID,
        "restaurant_id": ID,
        "page_index": INT,
        "fetched_at": TIMESTAMP,
        "body": STRING,
    },
)
LOGINS = Table(
    "service_logins",
    ["login_id"],
    {
        "login_id": ID,
        "account_id": ID,
        "requested_at": TIMESTAMP,
        "http_status": INT,
        "body": STRING,
    },
)

# Accounts used to poll the service. Their restaurant_id is maintained manually.

ACCOUNTS = Table(
    "service_accounts",
    ["account_id"],
    {"account_id": ID, "restaurant_id": ID, "login": STRING, "active": BOOLEAN},
)

# Operational tables. Lineage columns record the fetch that wrote each row, so a late-arriving older
# response cannot overwrite a newer one. They are null for rows migrated from another system.

LINEAGE = {"fetched_at": TIMESTAMP, "fetch_id": ID}
CONTACT_DETAILS = {
    "full_name": STRING,
    "email": STRING,
    "mobile": STRING,
    "birth_date": TIMESTAMP,
    "is_email_marketing_allowed": BOOLEAN,
    "is_sms_marketing_allowed": BOOLEAN,
}

RESTAURANTS = Table(
    "restaurants",
    ["restaurant_id"],
    {"restaurant_id": ID, "name": STRING, "menu_id": ID, **LINEAGE},
)
CUSTOMERS = Table(
    "restaurant_customers",
    ["customer_id"],
    {
        "customer_id": ID,
        "restaurant_id": ID,
        **CONTACT_DETAILS,
        "points": INT,
        "status": INT,
        "creation_date": TIMESTAMP,
        "order_count": INT,
        **LINEAGE,
    },
)
ADDRESSES = Table(
    "customer_addresses",
    ["address_id"],
    {
        "address_id": ID,
        "customer_id": ID,
        "restaurant_id": ID,
        "address_type": INT,
        "street1": STRING,
        "street2": STRING,
        "city_town_name": STRING,
        "postal_code": STRING,
        "phone": STRING,
        "latitude": DOUBLE,
        "longitude": DOUBLE,
        **LINEAGE,
    },
)
PROMOTIONS = Table(
    "promotions",
    ["promotion_id"],
    {
        "promotion_id": ID,
        "restaurant_id": ID,
        "company_id": ID,
        "external_id": ID,
        "promotion_type": INT,
        "benefit_type": INT,
        "name": STRING,
        "description": STRING,
        "once_per_customer": BOOLEAN,
        "only_first_order": BOOLEAN,
        "min_sub_total": MONEY,
        "discount_type": INT,
        "discount_amount": MONEY,
        "coupon_code": STRING,
        **LINEAGE,
    },
)
ORDERS = Table(
    "restaurant_orders",
    ["order_id"],
    {
        "order_id": ID,
        "restaurant_id": ID,
        "customer_id": ID,
        "address_id": ID,
        "promotion_id": ID,
        "creation_date": TIMESTAMP,
        "order_date": TIMESTAMP,
        "delivery_type": INT,
        "order_method": INT,
        "delivery_option_type": INT,
        "status": INT,
        "payment_status": INT,
        "sub_total": MONEY,
        "delivery_fee": MONEY,
        "service_charge": MONEY,
        "line_item_discount": MONEY,
        "discount": MONEY,
        "tip": MONEY,
        "total": MONEY,
        "total_paid": MONEY,
        "total_balance": MONEY,
        "used_points": INT,
        "number_of_orders": INT,
        "phone": STRING,
        "review_rating": INT,
        "review_message": STRING,
        **LINEAGE,
    },
    lookups=("restaurant_id", "customer_id"),
)
PAYMENTS = Table(
    "order_payments",
    ["payment_id"],
    {
        "payment_id": ID,
        "order_id": ID,
        "restaurant_id": ID,
        "payment_method_id": ID,
        "payment_method_type": INT,
        "payment_method_name": STRING,
        "sub_total": MONEY,
        "extra_charge": MONEY,
        "discount": MONEY,
        "tax": MONEY,
        "tip": MONEY,
        "amount": MONEY,
        "status": INT,
        **LINEAGE,
    },
    lookups=("order_id",),
)
OPERATIONAL_TABLES = (RESTAURANTS, CUSTOMERS, PROMOTIONS, ADDRESSES, ORDERS, PAYMENTS)

# Control tables that track load progress.

LEDGER = Table(
    "processed_orders",
    ["mark_id"],
    {
        "mark_id": ID,
        "order_id": ID,
        "restaurant_id": ID,
        "fact_type": STRING,
        "processed_date": TIMESTAMP,
    },
    lookups=("order_id",),
)
CHECKPOINTS = Table(
    "sync_checkpoints",
    ["restaurant_id"],
    {
        "restaurant_id": ID,
        "restaurant_name": STRING,
        "last_order_id": ID,
        "last_order_date": TIMESTAMP,
        "last_sync_date": TIMESTAMP,
        "total_orders_synced": COUNT,
    },
)
PAGE_TRACKERS = Table(
    "page_trackers",
    ["restaurant_id"],
    {
        "restaurant_id": ID,
        "restaurant_name": STRING,
        "last_page_index": INT,
        "last_updated": TIMESTAMP,
    },
)
CUSTOMER_VERSIONS = Table(
    "customer_versions",
    ["customer_key"],
    {
        "customer_key": ID,
        "customer_id": ID,
        "restaurant_id": ID,
        **CONTACT_DETAILS,
        "effective_date": TIMESTAMP,
        "expiration_date": TIMESTAMP,
        "is_current": BOOLEAN,
    },
)
CYCLE_COUNTS = (
    "pages_read",
    "failed_pages",
    "skipped",
    "failed",
    "loaded",
    "star_loaded",
)
CYCLE_REPORTS = Table(
    "sync_cycle_reports",
    ["restaurant_id", "cycle_time"],
    {
        "restaurant_id": ID,
        "cycle_time": TIMESTAMP,
        **dict.fromkeys(CYCLE_COUNTS, COUNT),
    },
)

# Quarantine tables for rejected rows and their rejection reasons.

REJECTED_ENVELOPES = Table(
    "rejected_envelopes", ["fetch_id"], {**ENVELOPES.columns, "reason": STRING}
)
FAILED_PAGES = Table(
    "failed_pages",
    ["page_id"],
    {"page_id": ID, "restaurant_id": ID, "page_index": INT, "cycle_time": TIMESTAMP},
)
FAILED_ORDERS = Table(
    "failed_orders",
    ["restaurant_id", "order_id"],
    {"restaurant_id": ID, "order_id": ID, "reason": STRING},
)
REJECTED_ORDERS = Table(
    "rejected_orders",
    ["order_id"],
    {"order_id": ID, "restaurant_id": ID, "customer_id": ID, "reason": STRING},
    lookups=("restaurant_id", "customer_id"),
)
REJECTED_PAYMENTS = Table(
    "rejected_payments",
    ["payment_id"],
    {"payment_id": ID, "order_id": ID, "reason": STRING},
)

# The star schema.

DIM_DATETIME = Table(
    "dim_datetime",
    ["datetime_key"],
    {
        "hour_start": TIMESTAMP,
        "datetime_key": ID,
        "calendar_date": DATE,
        "year": INT,
        "quarter": INT,
        "month": INT,
        "week": INT,
        "day": INT,
        "hour": INT,
        "minute": INT,
        "day_of_week": INT,
        "year_month": INT,
        "year_month_label": STRING,
        "month_name": STRING,
        "day_name": STRING,
        "day_part": STRING,
        "is_weekend": BOOLEAN,
        "is_holiday": BOOLEAN,
        "is_peak_hour": BOOLEAN,
        "is_business_hour": BOOLEAN,
    },
)
DIM_RESTAURANT = Table(
    "dim_restaurant",
    ["restaurant_id"],
    {
        "restaurant_id": ID,
        "restaurant_key": ID,
        "restaurant_name": STRING,
        "is_active": BOOLEAN,
    },
)
DIM_CUSTOMER = Table(
    "dim_customer",
    ["customer_key"],
    {
        **CUSTOMER_VERSIONS.columns,
        "restaurant_key": ID,
        "age_group": STRING,
        "lifetime_order_count": COUNT,
        "lifetime_order_value": MONEY_SUM,
        "average_order_value": MONEY,
        "first_order_date": TIMESTAMP,
        "last_order_date": TIMESTAMP,
        "customer_tenure_days": INT,
        "customer_segment": STRING,
    },
    lookups=("customer_id",),
)
# Exists only in a warehouse whose customer dimension tracks history (SCD Type 2).
CUSTOMER_HISTORY_START = Table(
    "customer_history_start", ["kept_since"], {"kept_since": TIMESTAMP}
)
DIM_PROMOTION = Table(
    "dim_promotion",
    ["promotion_id"],
    {
        "promotion_id": ID,
        "promotion_key": ID,
        "restaurant_id": ID,
        "restaurant_key": ID,
        "company_id": ID,
        "promotion_name": STRING,
        "promotion_description": STRING,
        "promotion_type": INT,
        "benefit_type": INT,
        "discount_type": INT,
        "discount_amount": MONEY,
        "min_subtotal": MONEY,
        "coupon_code": STRING,
        "is_first_order_only": BOOLEAN,
        "is_once_per_customer": BOOLEAN,
    },
)
DIM_PAYMENT_METHOD = Table(
    "dim_payment_method",
    ["restaurant_id", "payment_method_id"],
    {
        "restaurant_id": ID,
        "payment_method_id": ID,
        "payment_method_key": ID,
        "payment_method_name": STRING,
        "payment_method_type": INT,
        "is_digital": BOOLEAN,
        "is_card": BOOLEAN,
        "is_cash": BOOLEAN,
        "requires_extra_charge": BOOLEAN,
    },
)
FACT_ORDERS = Table(
    "fact_orders",
    ["order_id"],
    {
        "order_id": ID,
        "order_key": ID,
        "datetime_key": ID,
        "customer_key": ID,
        "restaurant_key": ID,
        "promotion_key": ID,
        "is_promotion_applied": BOOLEAN,
        "order_status": INT,
        "delivery_type": INT,
        "order_method": INT,
        "sub_total": MONEY,
        "delivery_fee": MONEY,
        "service_charge": MONEY,
        "total_discount": MONEY,
        "total": MONEY,
        "used_points": INT,
        "review_rating": INT,
        "review_message": STRING,
    },
)
FACT_PAYMENTS = Table(
    "fact_payments",
    ["payment_id"],
    {
        "payment_id": ID,
        "payment_key": ID,
        "order_id": ID,
        "order_key": ID,
        "datetime_key": ID,
        "payment_method_key": ID,
        "restaurant_key": ID,
        "sub_total": MONEY,
        "extra_charge": MONEY,
        "discount": MONEY,
        "tax": MONEY,
        "tip": MONEY,
        "total_amount": MONEY,
        "payment_status": INT,
    },
)

# Both metric fact tables include sales whose customer or restaurant is missing from the dimensions.
# They therefore keep the business keys, and the surrogate key is null for unknown members.

FACT_CUSTOMER_METRICS = Table(
    "fact_customer_metrics",
    ["order_id"],
    {
        "order_id": ID,
        "customer_id": ID,
        "restaurant_id": ID,
        "day": DATE,
        "customer_key": ID,
        "restaurant_key": ID,
        "datetime_key": ID,
        "daily_orders": COUNT,
        "daily_spend": MONEY_SUM,
        "points_used": COUNT,
        "running_order_count": COUNT,
        "running_total_spend": MONEY_SUM,
        "running_avg_order_value": MONEY,
        "days_since_last_order": INT,
        "order_frequency_days": DOUBLE,
    },
)
# Stored per day so the cumulative rating can be recomputed without reading historical orders.
RATING_TOTALS = ("rating_sum", "midnight_reviews", "midnight_rating_sum")
FACT_RESTAURANT_METRICS = Table(
    "fact_restaurant_metrics",
    ["restaurant_id", "day"],
    {
        "restaurant_id": ID,
        "day": DATE,
        "restaurant_key": ID,
        "datetime_key": ID,
        "total_orders": COUNT,
        "total_revenue": MONEY_SUM,
        "avg_order_value": DOUBLE,
        "before_peak_orders": COUNT,
        "peak_orders": COUNT,
        "after_peak_orders": COUNT,
        "delivery_orders": COUNT,
        "pickup_orders": COUNT,
        "cash_payments": COUNT,
        "card_payments": COUNT,
        "reward_points": COUNT,
        "orders_with_promotion": COUNT,
        "total_discount_amount": MONEY_SUM,
        "peak_hour": INT,
        "peak_hour_orders": COUNT,
        "daily_reviews_count": COUNT,
        "daily_avg_rating": DOUBLE,
        "cumulative_avg_rating": DOUBLE,
        **dict.fromkeys(RATING_TOTALS, COUNT),
    },
)
# Tracks each metric fact table's rows with a null surrogate key until the dimension member arrives.
UNRESOLVED_KEYS = {
    FACT_CUSTOMER_METRICS: Table(
        "unresolved_customer_metrics",
        ["order_id"],
        {
            "order_id": ID,
            "customer_id": ID,
            "restaurant_id": ID,
            "day": DATE,
            "reason": STRING,
        },
        lookups=("restaurant_id", "customer_id"),
    ),
    FACT_RESTAURANT_METRICS: Table(
        "unresolved_restaurant_metrics",
        ["restaurant_id", "day"],
        {"restaurant_id": ID, "day": DATE, "reason": STRING},
    ),
}
DIMENSIONS = (
    DIM_DATETIME,
    DIM_RESTAURANT,
    DIM_CUSTOMER,
    DIM_PROMOTION,
    DIM_PAYMENT_METHOD,
)
FACTS = (FACT_ORDERS, FACT_PAYMENTS, FACT_CUSTOMER_METRICS, FACT_RESTAURANT_METRICS)
