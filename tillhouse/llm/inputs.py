"""Reader for corpus tables stored as Parquet in a single directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_TOKENIZER = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``embeddings``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
