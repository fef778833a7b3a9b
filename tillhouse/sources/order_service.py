"""Client for fetching list pages and order details from the order service in Spark tasks.

Each input row is one request. Requests are partitioned across a fixed number of connections, and
each task logs in once per group of consecutive requests for a restaurant. Passwords are looked up
inside the tasks, so they never appear in a DataFrame, query plan or log.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import lru_cache
from http.client import HTTPException
from pathlib import Path
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import DataFrame

# API endpoints and required client identification parameters.
LOGIN_PATH = "/Account/Login"
LIST_PATH = "/Order/List"
DETAIL_PATH = "/order/Detail"
CLIENT_PARAMS = {"apiClient": 1, "apiClientVersion": 196}


def send_over_http(method: str, url: str, timeout_seconds: float) -> str:
    request = Request(url, method=method, headers={"Accept": "application/json"})
    with urlopen(request, timeout=timeout_seconds) as response:
        return response.read().decode("utf-8", errors="replace")


def password_from_folder(secrets_dir: str, login: str) -> str | None:
    """Read the password from the mounted secret file named after ``login``, if there is one."""
    secret_file = Path(secrets_dir, login)
    return (
        secret_file.read_text().strip()
        if secret_file.name == login and secret_file.is_file()
        else None
    )


@dataclass(frozen=True)
class OrderService:
    """Order service client with connection, authentication, rate limit and retry settings."""

    base_url: str
    password_of: Callable[[str], str | None]
    connections: int = 8
    page_size: int = 10
    pause_seconds: float = 0.5
    attempts: int = 3
    retry_seconds: float = 5.0
    timeout_seconds: float = 30.0
    send: Callable[[str, str, float], str] = send_over_http

    def fetch_pages(self, requests: DataFrame) -> DataFrame:
        """Fetch the page for each ``login`` and ``page_index``, adding ``fetched_at`` and ``body``."""

        def fetch_page(token: str, page_index: int) -> str | None:
            params = {
                "pageSize": self.page_size,
                "pageIndex": page_index,
                "sessionToken": token,
            }
            return self._call("GET", LIST_PATH, params)

        return self._fetch(requests, "page_index", fetch_page)

    def fetch_details(self, requests: DataFrame) -> DataFrame:
        """Fetch details for each ``login`` and ``order_id``, adding ``fetched_at`` and ``body``."""

        def fetch_detail(token: str, order_id: int) -> str | None:
            return self._call(
                "GET", DETAIL_PATH, {"ID": order_id, "SessionToken": token}
            )

        return self._fetch(requests, "order_id", fetch_detail)

    def _fetch(
        self,
        requests: DataFrame,
        param_column: str,
        fetch_body: Callable[[str, int], str | None],
    ) -> DataFrame:
        """Send the requests. ``body`` is null if the login fails or retries are exhausted."""

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            get_token = lru_cache(maxsize=1)(self._log_in)
            for batch in batches:
                fetch_times, bodies = [], []
                for login, param_value in zip(batch["login"], batch[param_column]):
                    token = get_token(login)
                    bodies.append(
                        None if token is None else fetch_body(token, int(param_value))
                    )
                    fetch_times.append(datetime.now(timezone.utc).replace(tzinfo=None))
                yield batch.assign(fetched_at=fetch_times, body=bodies)

        # Range partitioning colocates a restaurant's requests but can still split very large groups.
        partitioned = requests.repartitionByRange(
            self.connections, "login", param_column
        )
        schema = f"{requests.schema.toDDL()}, fetched_at timestamp_ntz, body string"
        return partitioned.sortWithinPartitions("login", param_column).mapInPandas(
            fetch_partition, schema
        )

    def _log_in(self, login: str) -> str | None:
        password = self.password_of(login)
        if password is None:
            return None
        response = self._call(
            "POST", LOGIN_PATH, {"email": login, "password": password, **CLIENT_PARAMS}
        )
        try:
            return json.loads(response)["SessionToken"] or None
        except (TypeError, ValueError, KeyError):
            return None

    def _call(self, method: str, path: str, params: dict) -> str | None:
        url = f"{self.base_url.rstrip('/')}{path}?{urlencode(params)}"
        for attempt in range(self.attempts):
            time.sleep(
                self.retry_seconds * 2 ** (attempt - 1)
                if attempt
                else self.pause_seconds
            )
            try:
                return self.send(method, url, self.timeout_seconds)
            except (OSError, HTTPException):
                continue
        return None
