"""End-to-end query and pipeline tests against SQL, the tokenizers library or held-out data."""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.builders import make_df, values
from tests.comparison import assert_matches_sql, connect_duckdb
from tests.llm.corpora import with_conflicting_columns
from tillhouse.llm import queries, statements
from tillhouse.llm.inputs import DEFAULT_TOKENIZER, read_corpus_table
from tillhouse.llm.tokenizer import tokenizer_path
from tillhouse.sources.scratch import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(DEFAULT_TOKENIZER))


@pytest.fixture(scope="module")
def encoded(small_data, tokenizer) -> dict[int, list[int]]:
    rows = (
        connect_duckdb(small_data)
        .sql("SELECT doc_id, text FROM documents ORDER BY 1")
        .fetchall()
    )
    return {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in rows
    }


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION_SQL),
        (queries.similar_documents, statements.SIMILAR_DOCUMENTS_SQL),
    ],
    ids=["benchmark_contamination", "similar_documents"],
)
def test_query_matches_reference_sql(spark, small_data, query, sql):
    assert_matches_sql(query(spark, small_data), sql, small_data)


def test_bpe_round_trip_matches_library(spark, small_data, tokenizer, encoded):
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            hashlib.sha256(
                tokenizer.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for doc_id, ids in encoded.items()
    ]
    assert values(queries.bpe_round_trip(spark, small_data)) == expected


def test_packed_token_files_match_library_ids(spark, small_data, encoded):
    ids_with_eos = [np.array([*ids, 2], "<u4") for ids in encoded.values()]
    offsets = accumulate(map(len, ids_with_eos), initial=0)
    expected = list(
        zip(encoded, offsets, map(len, ids_with_eos), map(zlib.crc32, ids_with_eos))
    )
    assert values(queries.packed_token_files(spark, small_data)) == expected


def test_language_id_is_accurate_on_held_out_documents(spark, small_data):
    predictions_df = queries.document_languages(spark, small_data).filter("held_out")
    labelled_df = predictions_df.join(
        read_corpus_table(spark, small_data, "documents"), "doc_id"
    )
    assert labelled_df.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.95


def test_model_outperforms_base_model_on_held_out_documents(spark, small_data):
    held_out_df = queries.document_scores(spark, small_data).filter("held_out")
    base_score, score = held_out_df.agg(F.sum("base_score"), F.sum("score")).first()
    assert base_score < score < 0


def test_page_texts_match_article_element_blocks(spark, small_data):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = (
        connect_duckdb(small_data)
        .sql("SELECT page_id, url, html FROM pages ORDER BY 1")
        .fetchall()
    )
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert values(queries.page_texts(spark, small_data)) == expected


def test_detects_notice_in_every_document_with_license_line(spark, small_data):
    notices_df = queries.document_licenses(spark, small_data).filter("notices <> ''")
    prefix_pattern = "(Licensed|Released|This work is licensed) under"
    line_pattern = f"(?m)^(All rights reserved|{prefix_pattern} [^|%$#*&]*)[.]$"
    sql = f"SELECT doc_id FROM documents WHERE regexp_matches(text, '{line_pattern}') ORDER BY 1"
    assert (
        values(notices_df, "doc_id")
        == connect_duckdb(small_data).sql(sql).fetchall()
        != []
    )


def test_embedding_link_counts_match_brute_force(spark, small_data):
    expected_counts = connect_duckdb(small_data).sql(
        """SELECT a.vec_id, count_if(list_cosine_similarity(a.embedding, b.embedding) >= 0.95) - 1
        FROM embeddings AS a, embeddings AS b GROUP BY 1 ORDER BY 1"""
    )
    result_df = queries.embedding_duplicates(spark, small_data)
    assert values(result_df, "vec_id", "n_links") == expected_counts.fetchall()


def test_each_stage_drops_only_expected_documents(spark, tiny_data, tokenizer):
    connection = connect_duckdb(tiny_data)
    (benchmark_text,) = connection.sql(
        "SELECT text FROM benchmark ORDER BY item_id"
    ).fetchall()[0]
    words = sorted({word for word in benchmark_text.lower().split() if word.isalpha()})
    texts = [
        " ".join(np.random.default_rng(seed).choice(words, 300)) for seed in range(4)
    ]
    rows = [
        *enumerate(texts[:3]),
        (2, texts[2]),
        (None, "unnamed " + words[0]),
        (10, None),
        (11, "1234 --"),
        (20, texts[0]),
        (21, texts[1] + " and more"),
        (30, f"{texts[3]} {benchmark_text}"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [(*row, "xx") for row in rows])
    )
    expected_ids_by_stage = [[0, 1, 2, 2, 20, 21, 30], [0, 1, 2, 30], [0, 1, 2]]
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for (_, stage), expected_ids in zip(
        filter_stages, expected_ids_by_stage, strict=True
    ):
        result_df = materialize(stage(spark, docs, tiny_data))
        assert result_df.dtypes == docs.dtypes
        assert values(result_df, "doc_id") == [
            (doc_id,) for doc_id in (None, *expected_ids)
        ]
        docs = result_df
    _, *rows_with_doc_id = values(tokenize(spark, docs, tiny_data), "doc_id", "ids")
    assert rows_with_doc_id == [
        (doc_id, tokenizer.encode(text).ids) for doc_id, text in enumerate(texts[:3])
    ]


def test_pipeline_runs_on_empty_tables(spark, tiny_data, tmp_path):
    for name in ("documents", "benchmark"):
        empty_df = read_corpus_table(spark, tiny_data, name).filter("false")
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
