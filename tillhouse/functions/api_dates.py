"""Parsing and formatting of the order service's date strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.times import EPOCH, as_column, timestamp_literal

# Epoch milliseconds at the start of year 1 and at the end of year 9999.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999

_SERVICE_DATE_PATTERN = r"\A/Date\((-?[0-9]+)\)/\z"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_OFFSET_PATTERN = r"([+-])([01][0-9]|2[0-3]):([0-5][0-9])"
_ISO_DATE_PATTERN = rf"\A{_DATE_PATTERN}(?:{_TIME_PATTERN}(?:Z|{_OFFSET_PATTERN})?)?\z"


def parse_service_date(text: Column | str, zone: str = "UTC") -> Column:
    """Parse an exact ``/Date(ms)/`` string to local time in ``zone``; return null if invalid."""
    epoch_millis = F.regexp_extract(text, _SERVICE_DATE_PATTERN, 1).try_cast("bigint")
    utc_ts = F.when(
        epoch_millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS),
        F.timestamp_add("MILLISECOND", epoch_millis, timestamp_literal(EPOCH)),
    )
    return (
        utc_ts
        if zone == "UTC"
        else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ts)
    )


def parse_iso_date(text: Column | str) -> Column:
    """The UTC time of an ISO 8601 date or date and time. A text without a zone is in UTC."""
    local_ts = F.regexp_extract(
        text, rf"\A{_DATE_PATTERN}(?:{_TIME_PATTERN})?", 0
    ).try_cast("timestamp_ntz")
    sign, hour, minute = (
        F.regexp_extract(text, _OFFSET_PATTERN + r"\z", group) for group in (1, 2, 3)
    )
    offset_minutes = F.concat(sign, hour).try_cast("int") * 60 + F.concat(
        sign, minute
    ).try_cast("int")
    utc_ts = F.timestamp_add("MINUTE", -F.zeroifnull(offset_minutes), local_ts)
    return F.when(
        as_column(text).rlike(_ISO_DATE_PATTERN) & F.year(utc_ts).between(1, 9999),
        utc_ts,
    )


def parse_any_date(text: Column | str) -> Column:
    """Parse a ``/Date(ms)/`` or ISO 8601 string to a UTC timestamp."""
    return F.coalesce(parse_service_date(text), parse_iso_date(text))


def format_time(ts: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format a timestamp using a Spark datetime pattern.

    Uses the JSON writer because it is the only formatter that ignores the session time zone.
    """
    json_col = F.to_json(
        F.struct(as_column(ts).alias("time")), {"timestampNTZFormat": pattern}
    )
    return F.get_json_object(json_col, "$.time")
