"""Test polling against a fake order service. All credentials are dummy values."""

from __future__ import annotations

import json
from datetime import datetime, time, timedelta
from functools import partial
from urllib.parse import parse_qsl, urlsplit

import pytest

from tests.builders import NOON, make_body, checkpoint, make_df, make_page, values
from tillhouse.operators.list_scan import QUICK_SYNC
from tillhouse.plans.polling import RunningHours, poll, poll_summary
from tillhouse.queries.inputs import read_current_lists, read_envelopes
from tillhouse.sources.envelopes import parse_valid_envelopes
from tillhouse.sources.order_service import (
    DETAIL_PATH,
    LOGIN_PATH,
    OrderService,
    password_from_folder,
    send_over_http,
)
from tillhouse.tables import CHECKPOINTS

LIST_LENGTHS = {"long": 95, "synced": 500}
ALWAYS_FAILING_ORDER = 7


def get_order_time(order_id: int) -> datetime:
    return NOON + timedelta(minutes=order_id)


class FlakyService:
    """Fake service that fails each request's first attempt, and every attempt for one order."""

    def __init__(self):
        self.tried: set[str] = set()

    def __call__(self, method: str, url: str, timeout_seconds: float) -> str:
        path = urlsplit(url).path
        query = dict(parse_qsl(urlsplit(url).query))
        if url not in self.tried or query.get("ID") == str(ALWAYS_FAILING_ORDER):
            self.tried.add(url)
            raise ConnectionError(url)
        if path == LOGIN_PATH:
            authenticated = method == "POST" and query["password"] == "right & made up"
            return json.dumps(
                {"SessionToken": query["email"]} if authenticated else {"ErrorCode": 1}
            )
        if path == DETAIL_PATH:
            return make_body(int(query["ID"]), get_order_time(int(query["ID"])))
        end = int(query["pageIndex"]) * 10
        order_ids = range(LIST_LENGTHS[query["sessionToken"]], 0, -1)[end - 10 : end]
        return make_page(
            1, [(order_id, get_order_time(order_id)) for order_id in order_ids]
        )["body"]


@pytest.fixture
def accounts(spark):
    logins = ["long", "synced", "refused", "unknown"]
    return make_df(spark, "restaurant_id bigint, login string", enumerate(logins, 1))


@pytest.fixture
def run_poll(spark, accounts, tmp_path):
    passwords = {
        "long": "right & made up\n",
        "synced": "right & made up",
        "refused": "wrong",
    }
    for login, password in passwords.items():
        (tmp_path / login).write_text(password)
    service = OrderService(
        "stand-in://orders",
        partial(password_from_folder, str(tmp_path)),
        connections=3,
        pause_seconds=0,
        retry_seconds=0,
        send=FlakyService(),
    )
    checkpoints = make_df(spark, CHECKPOINTS, [checkpoint(2, 495, get_order_time(495))])
    return partial(poll, service, accounts, checkpoints, str(tmp_path / "landing"))


def test_poll_paginates_until_stop_condition_and_tolerates_failures(run_poll, accounts):
    responses = run_poll(NOON)
    summary = values(poll_summary(accounts, responses))
    assert summary == [
        (1, 27, 0, 95, 1),
        (2, 3, 0, 14, 0),
        (3, 3, 3, 0, 0),
        (4, 3, 3, 0, 0),
    ]
    received_ids = values(parse_valid_envelopes(responses.envelopes, {}), "order_id")
    assert received_ids == [
        (order_id,)
        for order_id in [*range(1, 96), *range(487, 501)]
        if order_id != ALWAYS_FAILING_ORDER
    ]


def test_envelopes_accumulate_and_current_lists_come_from_latest_poll(
    spark, run_poll, tmp_path
):
    for hour in (12, 13):
        latest_poll = run_poll(NOON.replace(hour=hour), rules=QUICK_SYNC)
    envelopes = read_envelopes(spark, str(tmp_path / "landing"))
    assert values(envelopes, "fetch_id") == [
        (fetch_id,) for fetch_id in range(1, 2 * (50 + 14) + 1)
    ]
    assert values(read_current_lists(spark, str(tmp_path / "landing"))) == values(
        latest_poll.pages
    )


def test_poll_sends_no_requests_outside_schedule(run_poll, tmp_path):
    assert all(df.isEmpty() for df in run_poll(NOON.replace(hour=23)))
    assert not (tmp_path / "landing").exists()


def test_polling_schedule_can_span_midnight():
    monday_schedule = RunningHours(time(22), time(2), days=[1])
    allowed_hours = [
        hour
        for hour in range(48)
        if monday_schedule.include(datetime(2025, 6, 2) + timedelta(hours=hour))
    ]
    assert allowed_hours == [0, 1, 2, 22, 23]


def test_password_lookup_rejects_path_traversal(tmp_path):
    (tmp_path / "passwords").mkdir()
    (tmp_path / "other").write_text("made-up secret")
    assert password_from_folder(str(tmp_path / "passwords"), "../other") is None


def test_transport_decodes_utf8_and_replaces_invalid_bytes():
    assert send_over_http("GET", "data:,caf%C3%A9%FF", 1) == "café�"
