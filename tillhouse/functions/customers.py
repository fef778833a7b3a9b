"""Column expressions for customer segmentation and contact detail normalization."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.money import rounded_mean
from tillhouse.functions.times import as_column, timestamp_literal, days_between_floor

# Minimum order count for each segment, and minimum average order value for a VIP.
VIP_ORDERS = 24
VIP_AVERAGE = 50
REGULAR_ORDERS = 12
OCCASIONAL_ORDERS = 3

# Exclusive upper bound of each age group.
AGE_GROUPS = {"Under 18": 18, "18-24": 25, "25-34": 35, "35-44": 45, "45-54": 55}
OLDEST_AGE_GROUP = "55+"
UNKNOWN_AGE_GROUP = "Unknown"
DAYS_PER_YEAR = 365

UNKNOWN_DISTRICT = "unknown"


def customer_segment(order_count: Column | str, total_spend: Column | str) -> Column:
    """Return the customer segment for the given order count and total spend."""
    order_count = as_column(order_count)
    return (
        F.when(
            (order_count >= VIP_ORDERS)
            & (rounded_mean(total_spend, order_count) >= VIP_AVERAGE),
            "VIP",
        )
        .when(order_count >= REGULAR_ORDERS, "Regular")
        .when(order_count >= OCCASIONAL_ORDERS, "Occasional")
        .otherwise("New")
    )


def age_group(birth_date: Column | str, now: datetime) -> Column:
    """Return the age group as of ``now``, assuming 365-day years."""
    age_days = days_between_floor(birth_date, timestamp_literal(now))
    group = F.when(age_days.isNull(), UNKNOWN_AGE_GROUP)
    for label, upper_bound in AGE_GROUPS.items():
        group = group.when(age_days < upper_bound * DAYS_PER_YEAR, label)
    return group.otherwise(OLDEST_AGE_GROUP)


def is_email(email: Column | str) -> Column:
    return as_column(email).contains("@")


def is_mobile(mobile: Column | str) -> Column:
    """Check for a nonzero digit, to reject all-zero placeholders entered to bypass a form."""
    return as_column(mobile).rlike("[1-9]")


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase an email address for account matching; return null if invalid."""
    return F.when(is_email(email), F.lower(F.trim(email)))


def normalize_mobile(mobile: Column | str) -> Column:
    """Strip non-digits from a mobile number for account matching; return null if invalid."""
    return F.when(is_mobile(mobile), F.regexp_replace(mobile, "[^0-9]", ""))


def postal_district(postal_code: Column | str) -> Column:
    """Extract the outward code of a UK postcode; return 'unknown' if it is malformed."""
    compact_code = F.translate(postal_code, " ", "")
    outward_code = F.regexp_extract(
        compact_code, r"\A([A-Za-z0-9]{2,4})[A-Za-z0-9]{3}\z", 1
    )
    return F.when(outward_code != "", F.upper(outward_code)).otherwise(UNKNOWN_DISTRICT)
