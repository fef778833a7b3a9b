"""Maintain the SCD Type 2 history of customer contact details from a stream of envelopes.

A late-arriving envelope can split a version or move its start earlier, so all observations are
stored and each micro-batch rebuilds the history of the affected customers. A version's surrogate
key is the ID of its first fetch, so the key is stable as long as that fetch starts the version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.customer_history import build_version_history
from tillhouse.operators.flatten import extract_all_versions, get_source_fields
from tillhouse.sources.envelopes import parse_valid_envelopes
from tillhouse.sources.keys import KeySet
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import start_stream
from tillhouse.tables import (
    CONTACT_DETAILS,
    CUSTOMERS,
    BOOLEAN,
    ID,
    INT,
    LINEAGE,
    TIMESTAMP,
    Table,
)

CUSTOMER_OBSERVATIONS = Table(
    "customer_sightings",
    ["fetch_id"],
    {"customer_id": ID, **LINEAGE, **CONTACT_DETAILS},
    lookups=("customer_id",),
)
LIVE_CUSTOMER_VERSIONS = Table(
    "live_customer_versions",
    ["customer_key"],
    {
        "customer_id": ID,
        "version": INT,
        "customer_key": ID,
        **CONTACT_DETAILS,
        "effective_date": TIMESTAMP,
        "expiration_date": TIMESTAMP,
        "is_current": BOOLEAN,
    },
    lookups=("customer_id",),
)


def start_customer_versions(
    warehouse: Warehouse, envelopes: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that keeps `LIVE_CUSTOMER_VERSIONS` equivalent to a full batch rebuild."""
    customer_records = extract_all_versions(
        parse_valid_envelopes(envelopes, get_source_fields(CUSTOMERS)), CUSTOMERS
    )

    def apply_batch(batch: DataFrame) -> None:
        warehouse.insert_absent(CUSTOMER_OBSERVATIONS, batch.distinct())
        affected_keys = KeySet(batch.select("customer_id").distinct())
        versions = build_version_history(
            warehouse.read(CUSTOMER_OBSERVATIONS, affected_keys)
        )
        keyed_versions = versions.withColumnRenamed("fetch_id", "customer_key")
        warehouse.rewrite(LIVE_CUSTOMER_VERSIONS, affected_keys, keyed_versions)

    observations = CUSTOMER_OBSERVATIONS.conform(customer_records)
    return start_stream(
        LIVE_CUSTOMER_VERSIONS.name, observations, warehouse, apply_batch, interval
    )
