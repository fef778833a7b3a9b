"""Queries that take (spark, data_dir) and apply one operator to a full corpus table.

Results have one row per input row. Large outputs, such as token ids, are reported as digests,
which is enough to compare two runs or two implementations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import sanitize_utf8
from tillhouse.llm.bpe import TreeEncoder
from tillhouse.llm.chat import masked_text, parse_turns
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.embedding_dedup import find_near_duplicate_vectors
from tillhouse.llm.html_extraction import extract_main_text
from tillhouse.llm.inputs import DEFAULT_TOKENIZER, read_corpus_table
from tillhouse.llm.jaccard_join import cluster_similar_documents
from tillhouse.llm.language_id import identify_languages, train_language_tagger
from tillhouse.llm.language_model import score_documents, train_language_model
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.tokenizer import ColumnTokenizer, tokenizer_path
from tillhouse.sources.scratch import scratch_path

END_OF_DOCUMENT = 2


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs."""
    encoder = TreeEncoder(spark, tokenizer_path(DEFAULT_TOKENIZER, tokenizer_dir))
    documents = read_corpus_table(spark, data_dir, "documents")
    return encoder.encode(documents, round_trip=True, as_bytes=True).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def packed_token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write bit-packed token ids to the scratch directory, then read back and summarize them."""
    tokenizer = ColumnTokenizer.from_file(
        tokenizer_path(DEFAULT_TOKENIZER, tokenizer_dir)
    )
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    path = scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        sanitize_utf8("text"),
        path,
        tokenizer.vocabulary_size,
        END_OF_DOCUMENT,
        encode=lambda texts: tokenizer_bc.value.encode(texts),
    )
    return read_token_files(spark, path, as_bytes=True).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    tagger = train_language_tagger(documents.filter(~_is_held_out(3)))
    return identify_languages(documents, tagger).select(
        "doc_id",
        _is_held_out(3).alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").cast("long").alias("n_spans"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's matches at cosine 0.95, its cluster, and whether it is retained."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's full-text licence match and any one-line licence notices."""
    matches = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return matches.withColumn("notices", F.array_join("notices", ","))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, excluding the ``held_out`` fifth from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = train_language_model(documents.filter(~_is_held_out(5)))
    return score_documents(documents, model).select(
        "doc_id",
        _is_held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.scorer.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs with Jaccard similarity >= 0.9 on three-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return cluster_similar_documents(documents, shingle_words=3, threshold=0.9)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Return counts and digests of the turns and masked text parsed from rendered conversations.

    A digest needs the conversation's full text, so unlike rendering, this query collects all parts
    of each conversation into a single row.
    """

    def concat_parts(column: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct("part", column)))[column], ""
        )

    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parts = formatted.withColumn("turns", parse_turns("formatted")).withColumns(
        {
            "said": F.array_join(lines, ""),
            "masked": masked_text("formatted", "loss_spans"),
        }
    )
    return parts.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sha2(concat_parts("said"), 256).alias("turns_sha256"),
        F.sum(F.length("masked")).alias("loss_chars"),
        F.sha2(concat_parts("masked"), 256).alias("loss_sha256"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )


def _is_held_out(num_folds: int) -> Column:
    """Select one of ``num_folds`` folds by id checksum. Rows with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(1)
