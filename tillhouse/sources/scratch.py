"""Materialize intermediate results in scratch storage shared by all executors."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Parquet v2 data pages use delta encoding for IDs and timestamps.
COMPRESSION_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}
_SINGLE_PARTITION_MAX_BYTES = 2**16

_scoped_stage_paths: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared directory."""
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = _local_scratch_folder()
    return f"{shared_dir.rstrip('/')}/tillhouse/{prefix}-{uuid4().hex}"


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, packed: bool = False
) -> DataFrame:
    """Write ``rows`` to shared storage once and read them back, using ``spark`` if provided.

    The result survives executor loss, supports column pruning, and lets Spark choose join
    strategies from its actual size rather than an estimate. Set ``packed`` for wide rows to use
    stronger compression, which is slightly slower but needs much less disk space.
    """
    spark = spark or rows.sparkSession
    return _write_and_reload(spark, rows, _new_stage_path(spark), packed)


def materialize_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``job`` and clean up its intermediate staging data."""
    path = _new_stage_path(spark)
    with scratch_scope(spark):
        return _write_and_reload(spark, job(), path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data that `materialize` wrote within this context."""
    stage_paths: list[str] = []
    token = _scoped_stage_paths.set(stage_paths)
    try:
        yield
    finally:
        _scoped_stage_paths.reset(token)
        for path in stage_paths:
            SharedPath(spark, path).remove()


def _new_stage_path(spark: SparkSession) -> str:
    path = scratch_path(spark, "stage")
    stage_paths = _scoped_stage_paths.get()
    if stage_paths is not None:
        stage_paths.append(path)
    return path


def _write_and_reload(
    spark: SparkSession, rows: DataFrame, path: str, packed: bool = False
) -> DataFrame:
    # Dictionary encoding slows the write and would make Spark underestimate the data size.
    options = {
        "parquet.enable.dictionary": False,
        **(COMPRESSION_OPTIONS if packed else {}),
    }
    rows.write.options(**options).parquet(path)
    reloaded = spark.read.schema(rows.schema).parquet(path)
    # Spark can group and sort without a shuffle when it knows the data is in a single partition.
    return (
        reloaded.coalesce(1)
        if SharedPath(spark, path).size() <= _SINGLE_PARTITION_MAX_BYTES
        else reloaded
    )


@cache
def _local_scratch_folder() -> str:
    return tempfile.mkdtemp(prefix="tillhouse-")
