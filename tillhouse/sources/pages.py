"""Parse the service's paginated responses listing a restaurant's orders, newest first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.json_fields import (
    DATE,
    ID,
    Field,
    array_of,
    extract_columns,
    build_schema,
    with_parsed_document,
)

ENTRY_FIELDS = {
    "order_id": Field("ID", ID),
    "creation_date": Field("CreationDate", DATE),
}
PAGE_FIELDS = {"entries": Field("Data", array_of(ENTRY_FIELDS))}

_PAGE_COLUMNS = ["page_id", "restaurant_id", "page_index", "fetched_at"]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Return one row per raw page with a response body, including its ``entries`` array if any."""
    parsed_pages = with_parsed_document(
        pages.filter("body IS NOT NULL"), build_schema(PAGE_FIELDS)
    )
    return parsed_pages.select(
        *_PAGE_COLUMNS, *extract_columns(F.col("document"), PAGE_FIELDS)
    )


def explode_entries(parsed_pages: DataFrame) -> DataFrame:
    """Explode entries with a 1-based ``position``. A page without entries yields one null entry."""
    return parsed_pages.selectExpr(
        *_PAGE_COLUMNS, "posexplode_outer(entries) AS (entry_index, entry)"
    ).selectExpr(*_PAGE_COLUMNS, "entry_index + 1 AS position", "entry.*")


def get_failed_pages(pages: DataFrame) -> DataFrame:
    """Return the distinct page requests that have no response body."""
    return pages.filter("body IS NULL").select(_PAGE_COLUMNS).distinct()


def parse_list_entries(pages: DataFrame) -> DataFrame:
    """Deduplicate the parsed pages and return one row per entry."""
    return explode_entries(parse_pages(pages).distinct()).filter("position IS NOT NULL")


def get_listed_orders(pages: DataFrame) -> DataFrame:
    """Return the latest creation date per restaurant and order, ignoring null IDs and dates."""
    return (
        explode_entries(parse_pages(pages))
        .filter("order_id IS NOT NULL AND creation_date IS NOT NULL")
        .groupBy("restaurant_id", "order_id")
        .agg(F.max("creation_date").alias("creation_date"))
    )
