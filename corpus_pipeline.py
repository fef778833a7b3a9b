"""Corpus pipeline: language filtering, near-duplicate removal, decontamination, BPE tokenization.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of the corpus tables. Its
output is materialized as Parquet on the cluster's shared storage and read back by the next stage,
so losing an executor requires recomputing at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe import TreeEncoder
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.inputs import DEFAULT_TOKENIZER, read_corpus_table
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.language_id import filter_by_language, train_language_tagger
from tillhouse.llm.tokenizer import tokenizer_path
from tillhouse.sources.scratch import materialize, materialize_result


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the corpus's labelled languages."""
    return filter_by_language(docs, train_language_tagger(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at a Jaccard similarity threshold of 0.8 over five-word shingles."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count and the SHA-256 of its decoded text."""
    encoder = TreeEncoder(spark, tokenizer_path(DEFAULT_TOKENIZER))
    return encoder.encode(docs, round_trip=True).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", filter_languages),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table. Only the final stage's output files are retained."""

    def run_stages() -> DataFrame:
        docs = read_corpus_table(spark, sf_dir, "documents")
        for index, (_, stage) in enumerate(STAGES):
            docs = stage(spark, materialize(docs) if index else docs, sf_dir)
        return docs

    return materialize_result(spark, run_stages)
