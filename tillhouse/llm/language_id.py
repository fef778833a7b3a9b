"""Word-level language identification for documents (see `language_tagger`).

The model is fitted on a bounded sample of labelled passages and broadcast; it takes about a
megabyte per language. Every word of every text is then tagged without a shuffle.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import sliced_udf, sanitize_utf8, get_column_array
from tillhouse.llm.language_tagger import UNDETERMINED, LanguageTagger

PASSAGES_PER_LANGUAGE = 3_000
MAX_LANGUAGES = 256

# A passage starts with a letter, runs for up to 160 more characters, then finishes its last word.
_PASSAGE_PATTERN = r"\p{L}[^\n]{0,160}\p{L}{0,40}"
_LETTER_PATTERN = r"\p{L}"
_TAGS_TYPE = (
    "struct<lang: string, score: double,"
    " spans: array<struct<lang: string, start: bigint, end: bigint>>>"
)


def train_language_tagger(
    documents: DataFrame, passages_per_language: int = PASSAGES_PER_LANGUAGE
) -> LanguageTagger:
    """Train a tagger on the ``text`` and ``lang`` columns, ignoring rows that are missing either.

    Samples up to ``passages_per_language`` passages of about 200 characters for each of at most
    `MAX_LANGUAGES` languages. Passages are sampled by hash from the whole of each document, so the
    same rows give the same model regardless of partitioning.
    """
    labelled = documents.select(
        "doc_id", "lang", sanitize_utf8("text").alias("text")
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN))
    doc_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not doc_counts:
        return LanguageTagger.fit(pa.array([], pa.string()), [])
    sample = _sample_passages(labelled, doc_counts, passages_per_language).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("passage", "ascending")])
    return LanguageTagger.fit(
        get_column_array(sample, "passage"), sample["lang"].to_pylist()
    )


def identify_languages(documents: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` per row, based only on its text.

    ``score`` is the expected fraction of words in ``lang_pred``; ties are broken by language name.
    ``spans`` are the UTF-8 byte ranges of consecutive words in the same language. Texts that are
    null or have no letters get "und" with score 0, as do all texts if the tagger has no languages.
    """
    tags = _predict_language_tags(documents.sparkSession, tagger)
    return documents.select("doc_id", tags.alias("tags")).select(
        "doc_id", F.col("tags.lang").alias("lang_pred"), "tags.score", "tags.spans"
    )


def filter_by_language(
    documents: DataFrame,
    tagger: LanguageTagger,
    min_score: float = 0.5,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep documents whose language scores at least ``min_score`` and is in ``languages``, if given.

    All columns are preserved. If the tagger has no languages, only texts without letters are dropped.
    """
    if not tagger.languages:
        return documents.filter(F.col("text").rlike(_LETTER_PATTERN))
    tags = _predict_language_tags(documents.sparkSession, tagger)
    is_allowed = (
        tags.lang != UNDETERMINED if languages is None else tags.lang.isin(languages)
    )
    return documents.filter(is_allowed & (tags.score >= min_score))


def _predict_language_tags(spark: SparkSession, tagger: LanguageTagger) -> Column:
    broadcast_tagger = spark.sparkContext.broadcast(tagger)

    def tag_languages(texts: pa.Array) -> pa.Array:
        return broadcast_tagger.value.tag(texts)

    return sliced_udf(spark, tag_languages, _TAGS_TYPE)(sanitize_utf8("text"))


def _sample_passages(
    labelled: DataFrame, doc_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` passages per language, from about ``limit`` of its documents."""

    def lookup_by_lang(values: dict[str, int]) -> Column:
        return F.create_map(*[F.lit(item) for pair in values.items() for item in pair])[
            F.col("lang")
        ]

    sampled = labelled.filter(
        F.pmod(F.xxhash64("doc_id", "text"), lookup_by_lang(doc_counts)) < limit
    )
    quota = lookup_by_lang(
        {lang: 2 * math.ceil(limit / count) for lang, count in doc_counts.items()}
    )
    passages = F.transform(
        F.regexp_extract_all("text", F.lit(_PASSAGE_PATTERN), 0),
        lambda passage: F.struct(
            F.xxhash64(passage).alias("draw"), passage.alias("passage")
        ),
    )
    candidates = sampled.select(
        "lang", F.inline(F.slice(F.sort_array(passages), 1, quota))
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "passage"))
    return (
        candidates.withColumn("rank", rank)
        .filter(F.col("rank") <= limit)
        .select("lang", "passage")
    )
