"""Publish extracts for a reporting tool, partitioned by month.

A refresh writes its months to new folders, then publishes an index mapping every month to its
folder. Concurrent readers of the previous version are unaffected.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.sources.files import SharedPath


def publish_months(
    df: DataFrame, path: str, months: Collection[int] | None = None
) -> None:
    """Publish ``df`` partitioned by ``year_month``, for the given months (e.g. 202501) or all."""
    spark = df.sparkSession
    version, index = _read_latest_index(spark, path)
    folders = {}
    if months is not None:
        df = df.filter(F.col("year_month").isin(list(months)))
        folders = {
            month: folder
            for month, folder in index["folders"].items()
            if int(month) not in months
        }

    version_folder = f"edition-{version + 1:06d}-{uuid4().hex}"
    # Rebalance to handle skew: small months get one file and large ones are split across tasks.
    rebalanced = df.withColumn("month", F.col("year_month")).hint("rebalance", "month")
    rebalanced.write.partitionBy("month").parquet(f"{path}/{version_folder}")
    for child in SharedPath(spark, f"{path}/{version_folder}").children():
        if child.startswith("month="):
            folders[child.removeprefix("month=")] = f"{version_folder}/{child}"

    index = {"folders": folders, "schema": df.schema.jsonValue()}
    SharedPath(spark, f"{path}/index/{version + 1:06d}.json").publish_text(
        json.dumps(index)
    )


def published_folders(spark: SparkSession, path: str) -> dict[int, str]:
    """Return the current folder for each published month."""
    _, index = _read_latest_index(spark, path)
    return {
        int(month): f"{path}/{folder}" for month, folder in index["folders"].items()
    }


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of every published month."""
    version, index = _read_latest_index(spark, path)
    if version == 0:
        raise FileNotFoundError(f"nothing has been published in {path}")
    folders = [f"{path}/{folder}" for folder in index["folders"].values()]
    return spark.read.schema(StructType.fromJson(index["schema"])).parquet(*folders)


def _read_latest_index(spark: SparkSession, path: str) -> tuple[int, dict]:
    index_files = [
        name
        for name in SharedPath(spark, f"{path}/index").children()
        if name.endswith(".json")
    ]
    if not index_files:
        return 0, {"folders": {}}
    index_json = SharedPath(spark, f"{path}/index/{index_files[-1]}").read_text()
    return int(index_files[-1].removesuffix(".json")), json.loads(index_json)
