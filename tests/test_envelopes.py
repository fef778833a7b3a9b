"""Tests for envelope parsing. The malformed response bodies are synthetic."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest

from tests.builders import (
    NOW,
    make_body,
    make_envelope,
    make_response,
    make_df,
    make_payment,
    values,
)
from tillhouse.operators import envelope_checks
from tillhouse.operators.flatten import extract_latest_rows
from tillhouse.sources.envelopes import parse_envelopes, parse_valid_envelopes
from tillhouse.sources.folders import land_responses, read_responses
from tillhouse.tables import ADDRESSES, ENVELOPES, ORDERS, PAYMENTS, PROMOTIONS


def make_envelopes_df(spark, *bodies):
    return make_df(
        spark,
        ENVELOPES,
        [make_response(fetch_id, 1, body) for fetch_id, body in enumerate(bodies)],
    )


def test_invalid_body_gets_first_matching_rejection_reason(spark):
    valid = make_body(1)
    cases = {
        None: [
            valid,
            f" \n{valid}\n",
            make_body(1, Total="n/a"),
            make_body(1, Payments=5, Extra={"a": []}),
        ],
        "unreadable": [
            *(
                None,
                "",
                "null",
                "[]",
                "<html></html>",
                f"[{valid}]",
                valid[:-1],
                valid[:40],
            ),
            *(
                valid + valid,
                valid + "}",
                valid + ",",
                valid + ',"more":1',
                valid.replace('"', "'"),
            ),
            valid.replace('"Total": 10.0', '"Total": NaN'),
        ],
        "api_error": [
            "{}",
            '{"ErrorCode": 7}',
            valid.replace('"ErrorCode": 0', '"ErrorCode": "0"'),
        ],
        "no_data": [
            '{"ErrorCode": 0}',
            '{"ErrorCode": 0, "Data": []}',
            valid.replace("Data", "data"),
        ],
        "missing_id": [
            make_body(None),
            make_body("1"),
            make_body(1.5),
            make_body(2**63),
            make_body(1, Customer=None),
        ],
        "bad_date": [
            make_body(1, CreationDate=value)
            for value in (None, "2025-01-01", 1700000000000)
        ],
    }
    bodies = [text for texts in cases.values() for text in texts]
    parsed = parse_envelopes(make_envelopes_df(spark, *bodies), keep_bodies=True)
    reasons = dict(values(parsed, "body", "reason"))
    assert reasons == {
        text: reason for reason, texts in cases.items() for text in texts
    }


def test_type_mismatch_nulls_only_the_affected_field(spark):
    mistyped_body = make_body(
        1,
        Status="4",
        Total="12.50",
        Phone=4412,
        Tip=[1],
        SubTotal=2.675,
        ReviewMessage="ok",
    )
    (row,) = extract_latest_rows(
        parse_valid_envelopes(make_envelopes_df(spark, mistyped_body)), ORDERS
    ).collect()
    assert (row.status, row.total, row.phone) == (None, None, None)
    assert (row.tip, row.sub_total, row.review_message) == (0, Decimal("2.68"), "ok")


def test_invalid_external_ids_default_to_zero(spark):
    raw_ids = [
        "007",
        12,
        "AB1",
        "",
        None,
        " 5",
        "-3",
        -3,
        "1.5",
        "９",
        str(2**63),
        "5\n",
    ]
    bodies = [
        make_body(1, Promotion={"ID": i, "ExternalID": raw_id})
        for i, raw_id in enumerate(raw_ids)
    ]
    df = extract_latest_rows(
        parse_valid_envelopes(make_envelopes_df(spark, *bodies)), PROMOTIONS
    )
    assert [
        external_id for _, external_id in values(df, "promotion_id", "external_id")
    ] == [7, 12] + [0] * 10


def test_only_delivery_orders_have_an_address(spark):
    bodies = [
        make_body(method, OrderMethod=method, CustomerAddress={"ID": method})
        for method in (1, 2)
    ]
    envelopes = parse_valid_envelopes(make_envelopes_df(spark, *bodies))
    assert values(extract_latest_rows(envelopes, ADDRESSES), "address_id") == [(1,)]
    assert values(extract_latest_rows(envelopes, ORDERS), "order_id", "address_id") == [
        (1, 1),
        (2, None),
    ]


def test_deduplication_keeps_last_payment_of_latest_fetch(spark):
    raw_payments = [
        make_payment(5, 1, Amount=1),
        "junk",
        make_payment(None, 1),
        make_payment(5, 1, Amount=2),
    ]
    rows = [
        make_envelope(1, 1, fetched_at=NOW, Payments=[make_payment(5, 1, Amount=3)]),
        make_envelope(2, 1, fetched_at=NOW, Payments=raw_payments),
        make_envelope(
            3,
            1,
            fetched_at=NOW - timedelta(days=1),
            Payments=[make_payment(5, 1, Amount=4)],
        ),
    ]
    payments = extract_latest_rows(
        parse_valid_envelopes(make_df(spark, ENVELOPES, rows)), PAYMENTS
    )
    assert values(payments, "payment_id", "amount") == [(5, 2)]


def test_length_checks_count_code_points(spark):
    violations = envelope_checks.find_length_violations(
        make_envelopes_df(
            spark, make_body(1, Phone="😀" * 15), make_body(2, Phone="😀" * 16)
        )
    )
    assert values(violations) == [(1, 2, "Phone", 15, 16)]


def test_field_checks_accept_custom_rules(spark):
    envelopes = make_envelopes_df(
        spark,
        make_body(1, OrderMethod=2, UsedPoints=501),
        make_body(2, UsedPoints="5", Phone=""),
    )
    violations = envelope_checks.find_field_violations(
        envelopes, ["Phone"], {"UsedPoints": (None, 500)}
    )
    assert values(violations, "order_id", "field", "problem") == [
        (1, "Phone", "missing"),
        (1, "UsedPoints", "out_of_range"),
        (2, "CustomerAddress", "missing"),
        (2, "UsedPoints", "not_numeric"),
    ]


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_landed_responses_round_trip_losslessly(spark, tmp_path, file_format):
    bodies = [None, "", '{"cut": "of', "two\nlines\r  \\ \x00 é 😀", make_body(1)]
    fetched_at = NOW.replace(microsecond=123456)
    df = make_df(
        spark,
        ENVELOPES,
        [make_response(i, 1, body, fetched_at) for i, body in enumerate(bodies)],
    )
    land_responses(df, str(tmp_path), file_format)
    assert values(
        read_responses(spark, str(tmp_path), ENVELOPES, file_format)
    ) == values(df)


def test_duplicate_json_key_is_accepted_regardless_of_selected_fields(spark):
    # Synthetic body with a duplicate JSON key and a string in a numeric field.
    body = make_body(1, Total="ten").replace('"Status": 4', '"Status": 3, "Status": 4')
    raw_df = make_df(spark, ENVELOPES, [make_response(1, 1, body)])
    assert values(parse_envelopes(raw_df), "reason", "status", "total") == [
        (None, 4, None)
    ]
    assert values(parse_envelopes(raw_df, {}), "reason") == [(None,)]
    profile = envelope_checks.profile_fields(raw_df).filter("field = 'DeliveryType'")
    assert values(profile, "present") == [(1,)]
