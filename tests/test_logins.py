"""Tests for login response parsing. The tokens are synthetic and grant no access."""

from __future__ import annotations

import json
from base64 import urlsafe_b64encode

from tests.builders import NOW, make_df, values
from tillhouse.sources.logins import parse_logins
from tillhouse.tables import LOGINS


def make_login_response(payload: object, company: object = 9) -> str:
    encoded_payload = (
        urlsafe_b64encode(json.dumps(payload).encode()).decode().rstrip("=")
    )
    return json.dumps(
        {"SessionToken": f"head.{encoded_payload}.", "Company": {"ID": company}}
    )


def test_parse_logins_prefers_token_company_id_and_classifies_failures(spark):
    cases = [
        (200, make_login_response({"CompanyID": 7, "note": "???>>>"}), "ok", 7),
        (200, make_login_response({"CompanyID": "008"}), "ok", 8),
        (200, make_login_response({"CompanyID": "-8"}), "ok", 9),
        (200, make_login_response({"CompanyID": 7.5}), "ok", 9),
        (200, '{"SessionToken": "opaque", "Company": {"ID": 9}}', "ok", 9),
        (200, make_login_response([7], company="9"), "no_company", None),
        (200, '{"SessionToken": 5}', "no_token", None),
        (200, "<html>", "unreadable", None),
        (503, "{}", "http_error", None),
        (None, None, "no_response", None),
    ]
    rows = [(login_id, 1, NOW, *case[:2]) for login_id, case in enumerate(cases)]
    parsed = parse_logins(make_df(spark, LOGINS, rows * 2))
    expected = [(login_id, *case[2:]) for login_id, case in enumerate(cases)]
    assert values(parsed, "login_id", "outcome", "company_id") == expected
