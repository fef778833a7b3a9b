"""Paths and file I/O for exported tables and API response landing directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import SharedPath
from tillhouse.tables import Table

# Preserve microseconds; Spark's default JSON timestamp format has only millisecond precision.
_FILE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


def table_path(base_dir: str, table: Table) -> str:
    """Return the table's Parquet path within a directory of exported tables."""
    return f"{base_dir.rstrip('/')}/{table.name}.parquet"


def landing_path(landing_dir: str, table: Table) -> str:
    """Return the page or envelope landing path, which has one timestamped subdirectory per poll."""
    return f"{landing_dir.rstrip('/')}/{table.name}"


def list_landed_polls(spark: SparkSession, landing_dir: str, table: Table) -> list[str]:
    """List the subdirectories of completed polls, oldest first."""
    root = landing_path(landing_dir, table)
    return [
        f"{root}/{name}"
        for name in SharedPath(spark, root).children()
        if name[0].isdigit()
    ]


def land_responses(
    responses: DataFrame, path: str, file_format: str = "parquet"
) -> None:
    """Append responses to a landing directory.

    Bodies are stored as raw strings, so a malformed body cannot corrupt a file.
    """
    # Use small row groups so that multiple cores can parse one file in parallel.
    writer = responses.write.option("parquet.block.size", 4 * 2**20).options(
        **_FILE_OPTIONS
    )
    writer.save(path, file_format, "append")


def read_responses(
    spark: SparkSession, path: str, table: Table, file_format: str = "parquet"
) -> DataFrame:
    """Read landed pages or envelopes from Parquet or JSON files.

    Parsing bodies is far more expensive than reading them, so inputs with fewer partitions
    than cores are repartitioned first. Larger inputs are not shuffled.
    """
    responses = spark.read.load(
        path, file_format, table.schema, recursiveFileLookup=True, **_FILE_OPTIONS
    )
    parallelism = spark.sparkContext.defaultParallelism
    return (
        responses.repartition(parallelism)
        if responses.rdd.getNumPartitions() < parallelism
        else responses
    )


def stream_responses(
    spark: SparkSession,
    path: str,
    table: Table,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a landing directory as a stream, processing the oldest files first."""
    reader = spark.readStream.options(recursiveFileLookup=True, **_FILE_OPTIONS)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path, file_format, table.schema)
