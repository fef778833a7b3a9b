"""Shared query helpers: input readers, default timestamps and output formatting."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import (
    list_landed_polls,
    landing_path,
    read_responses,
    table_path,
)
from tillhouse.sources.scratch import scratch_path
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import ENVELOPES, PAGES, Table

# Queries never read the system clock, so runs are reproducible. By default, loads use LOAD_TIME
# and reports are computed as of REPORT_TIME.
LOAD_TIME = datetime(2025, 7, 1)
REPORT_TIME = datetime(2025, 5, 1)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from the warehouse at ``data_dir``, or from Parquet if there is no warehouse."""
    source = Warehouse(spark, data_dir)
    if source.exists():
        return source.read(table)
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def read_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read envelopes from all polls landed in ``data_dir``, falling back to the exported table."""
    return _read_all_polls(spark, data_dir, ENVELOPES)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read pages from all polls landed in ``data_dir``, falling back to the exported table."""
    return _read_all_polls(spark, data_dir, PAGES)


def read_current_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages to scan from the latest poll only, as each poll starts at the first page."""
    poll_paths = list_landed_polls(spark, data_dir, PAGES)
    return read_responses(
        spark, poll_paths[-1] if poll_paths else table_path(data_dir, PAGES), PAGES
    )


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a warehouse in the shared scratch directory, seeded with the given tables."""
    source = Warehouse(spark, data_dir)
    root = scratch_path(spark, "warehouse")
    if source.exists():
        return source.branch(root)
    warehouse = Warehouse(spark, root)
    with warehouse.transaction():
        for table in tables:
            warehouse.adopt(table, table_path(data_dir, table))
    return warehouse


def cast_money_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output; monetary amounts stay exact until this step."""
    return df.selectExpr(
        *[
            (
                f"CAST(`{name}` AS double) AS `{name}`"
                if dtype.startswith("decimal")
                else f"`{name}`"
            )
            for name, dtype in df.dtypes
        ]
    )


def _read_all_polls(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    poll_paths = list_landed_polls(spark, data_dir, table)
    path = landing_path(data_dir, table) if poll_paths else table_path(data_dir, table)
    return read_responses(spark, path, table)
