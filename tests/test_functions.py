"""Boundary tests for the business rules."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from tests.builders import NOW, make_df
from tillhouse.functions import api_dates, customers, money, times, trading_hours

# This time falls in the DST gap for Europe/London, the test session's time zone.
DST_GAP_TIME = datetime(2025, 3, 30, 1, 30)


def evaluate(spark, schema: str, inputs, expression: Column) -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [row[0] for row in make_df(spark, schema, rows).select(expression).collect()]


def assert_maps(spark, schema: str, expression: Column, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, schema, cases, expression))) == cases


def test_service_dates_are_parsed_strictly(spark):
    cases = {
        "/Date(0)/": datetime(1970, 1, 1),
        "/Date(-86400001)/": datetime(1969, 12, 30, 23, 59, 59, 999000),
        "/Date(1743298200000)/": DST_GAP_TIME,
        "/Date(253402300799999)/": datetime(9999, 12, 31, 23, 59, 59, 999000),
    }
    malformed = [
        None,
        "",
        "null",
        "/Date(abc)/",
        "/Date()/",
        "/Date(+5)/",
        "/Date(1+0100)/",
    ]
    near_matches = [
        " /Date(1)/",
        "/Date(1)/\n",
        "/date(1)/",
        "/Date(１)/",
        "2024-01-01",
    ]
    out_of_range = [
        "/Date(253402300800000)/",
        "/Date(-62135596800001)/",
        f"/Date({10**30})/",
    ]
    cases |= dict.fromkeys(malformed + near_matches + out_of_range)
    assert_maps(spark, "text string", api_dates.parse_service_date("text"), cases)


def test_service_dates_can_be_parsed_as_local_time(spark):
    local_time = api_dates.parse_service_date("text", zone="Europe/London")
    assert_maps(
        spark,
        "text string",
        local_time,
        {"/Date(1751328000000)/": datetime(2025, 7, 1, 1)},
    )


def test_lenient_date_parsing_accepts_iso_formats(spark):
    cases = {
        "/Date(1000)/": datetime(1970, 1, 1, 0, 0, 1),
        "2024-02-29": datetime(2024, 2, 29),
        "2025-03-30T01:30:00": DST_GAP_TIME,
        "2025-01-01T00:00:00.123456Z": datetime(2025, 1, 1, 0, 0, 0, 123456),
        "2025-01-01T00:30:00+05:45": datetime(2024, 12, 31, 18, 45),
        "2025-01-01T00:00:00-00:30": datetime(2025, 1, 1, 0, 30),
    }
    invalid = [
        "2025-02-29",
        "2025-01-01T24:00:00",
        "0000-01-01",
        "2025-01-01T00:00:00+25:00",
    ]
    unsupported = [
        "2025-1-1",
        "2025-01-01 10:00:00",
        "2025-01-01T10:00",
        "2025-01-01Z",
        "ASAP",
    ]
    cases |= dict.fromkeys([*invalid, *unsupported, "2025-01-01T00:00:00.1234567"])
    cases |= dict.fromkeys(["0001-01-01T00:00:00+01:00", "9999-12-31T23:59:59-01:00"])
    assert_maps(spark, "text string", api_dates.parse_any_date("text"), cases)


def test_formatting_drops_fractional_seconds_and_ignores_session_timezone(spark):
    cases = {
        DST_GAP_TIME: "2025-03-30 01:30:00",
        datetime(1969, 12, 31, 23, 59, 59, 999000): "1969-12-31 23:59:59",
        None: None,
    }
    assert_maps(spark, "at timestamp_ntz", api_dates.format_time("at"), cases)
    short_date = api_dates.format_time("at", "dd/MM/yyyy")
    assert_maps(spark, "at timestamp_ntz", short_date, {DST_GAP_TIME: "30/03/2025"})


def test_hours_are_truncated_not_rounded(spark):
    end_of_hour = DST_GAP_TIME.replace(minute=59, second=59, microsecond=999999)
    assert_maps(
        spark, "at timestamp_ntz", times.hour_key("at"), {end_of_hour: 202503300100}
    )
    assert_maps(
        spark, "at timestamp_ntz", times.midnight_key("at"), {end_of_hour: 202503300000}
    )
    assert_maps(
        spark,
        "at timestamp_ntz",
        times.start_of_hour("at"),
        {end_of_hour: datetime(2025, 3, 30, 1)},
    )


def test_days_between_uses_24_hour_days(spark):
    start = datetime(2025, 3, 29, 12)
    epsilon = timedelta(microseconds=1)
    day = timedelta(days=1)
    ends = [start + epsilon, start + day - epsilon, start + day, start + day + epsilon]
    start_col = times.timestamp_literal(start)
    assert evaluate(
        spark, "at timestamp_ntz", ends, times.days_between_floor(start_col, "at")
    ) == [0, 0, 1, 1]
    assert evaluate(
        spark, "at timestamp_ntz", ends, times.days_between_ceil(start_col, "at")
    ) == [1, 1, 1, 2]


def test_timezone_aware_datetime_is_rejected(spark):
    with pytest.raises(ValueError, match="without a zone"):
        times.timestamp_literal(NOW.replace(tzinfo=timezone.utc))


def test_rounded_mean_is_exact_and_rounds_half_away_from_zero(spark):
    rng = random.Random(1)
    pairs = [
        (Decimal(rng.randint(-9999, 9999)) / 100, rng.randint(1, 40))
        for _ in range(300)
    ]
    pairs += [
        (Decimal("-0.25"), 2),
        (Decimal("5.35"), 2),
        (Decimal("9999999999999999.99"), 7),
    ]
    cases = {
        pair: (pair[0] / pair[1]).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for pair in pairs
    }
    cases[None, 0] = 0
    assert_maps(
        spark, "total decimal(18,2), n bigint", money.rounded_mean("total", "n"), cases
    )


def test_segments_change_at_their_thresholds(spark):
    cases = {
        (0, Decimal(0)): "New",
        (2, Decimal(500)): "New",
        (3, Decimal(3)): "Occasional",
        (11, Decimal(5000)): "Occasional",
        (12, Decimal(12)): "Regular",
        (23, Decimal(5000)): "Regular",
        (24, Decimal("1199.87")): "Regular",
        (24, Decimal("1199.88")): "VIP",
    }
    segment = customers.customer_segment("orders", "spend")
    assert_maps(spark, "orders bigint, spend decimal(18,2)", segment, cases)


def test_age_group_boundaries_use_365_day_years(spark):
    groups = ["Under 18", "18-24", "25-34", "35-44", "45-54", "55+"]
    cases = {None: "Unknown", NOW + timedelta(days=9000): "Under 18"}
    for younger, older, age in zip(groups, groups[1:], (18, 25, 35, 45, 55)):
        cases[NOW - timedelta(days=365 * age, seconds=-1)] = younger
        cases[NOW - timedelta(days=365 * age)] = older
    assert_maps(spark, "born timestamp_ntz", customers.age_group("born", NOW), cases)


def test_every_hour_maps_to_expected_trading_periods(spark):
    periods = trading_hours.trading_periods("at")
    timestamps = [NOW + timedelta(hours=hour) for hour in range(24)]

    def get_initials(column: str) -> str:
        results = evaluate(spark, "at timestamp_ntz", timestamps, periods[column])
        return "".join(str(value)[0] for value in results)

    assert get_initials("day_part") == "oooooobbbbbolllloddddddo"
    assert get_initials("is_peak_hour") == "FFFFFFFTTTTTTTTTTFTTFTFF"
    assert get_initials("is_business_hour") == "FFFFFFTTTTTTTTTTTTTTTTTF"


def test_contact_details_are_normalized(spark):
    # The contact details are synthetic.
    normalized = F.array(
        customers.normalize_email("text"), customers.normalize_mobile("text")
    )
    cases = {
        " Pat@Example.ORG ": ["pat@example.org", None],
        "+44 (0)70-01": [None, "4407001"],
        "000 000": [None, None],
    }
    assert_maps(spark, "text string", normalized, cases)


def test_postal_districts(spark):
    cases = {"zz1 1aa": "ZZ1", " Z1 1AA": "Z1", "ZZ1A1AA": "ZZ1A"}
    cases |= dict.fromkeys(
        [None, "", "Z1AA", "ZZ11A1AA", "ZZ1-1AA", "ßz11aa", "ZZ11AA\n"], "unknown"
    )
    assert_maps(spark, "code string", customers.postal_district("code"), cases)
