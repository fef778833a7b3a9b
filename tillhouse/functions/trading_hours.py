"""Restaurant trading periods: day parts, peak hours, business hours and weekends."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.times import as_column, day_of_week

# Hour ranges for each period in the calendar dimension.
DAY_PARTS = {"breakfast": range(6, 11), "lunch": range(12, 16), "dinner": range(17, 23)}
OTHER_DAY_PART = "off_hours"
PEAK_HOURS = (range(7, 17), range(18, 20), range(21, 22))
BUSINESS_HOURS = range(6, 23)

# Hour range for each order count in the daily restaurant metrics.
ORDER_BANDS = {
    "before_peak_orders": range(6, 18),
    "peak_orders": range(18, 21),
    "after_peak_orders": range(21, 24),
}

# A restaurant's weekend is Friday, Saturday and Sunday.
WEEKEND_DAYS = (5, 6, 7)


def is_in_periods(hour: Column | str, *periods: range) -> Column:
    """Check whether an hour of the day falls within any of the given periods."""
    return as_column(hour).isin([h for period in periods for h in period])


def day_part(hour: Column | str) -> Column:
    cases = [
        F.when(is_in_periods(hour, period), name) for name, period in DAY_PARTS.items()
    ]
    return F.coalesce(*cases, F.lit(OTHER_DAY_PART))


def trading_periods(ts: Column | str) -> dict[str, Column]:
    """Return the trading period expressions for a timestamp, keyed by column name."""
    hour = F.hour(ts)
    return {
        "day_part": day_part(hour),
        "is_peak_hour": is_in_periods(hour, *PEAK_HOURS),
        "is_business_hour": is_in_periods(hour, BUSINESS_HOURS),
        "is_weekend": day_of_week(ts).isin(*WEEKEND_DAYS),
    }
