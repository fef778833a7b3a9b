"""Tests that chunked BPE encoding exactly matches the tokenizers library on the full text."""

from __future__ import annotations

import random
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import make_df, values
from tests.llm.corpora import (
    make_documents,
    generate_words,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tillhouse.llm.bpe import EncodedSpan, TreeEncoder, merge_trees, split_into_leaves
from tillhouse.llm.tokenizer import ColumnTokenizer, tokenizer_path

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# The final combining mark composes with the base letter despite all the marks in between.
LONG_COMBINING_SEQUENCE = "e" + "\u0316" * 999 + "\u0301"
FRAGMENTS = [
    *"aAbsJ'.,!1 \n\t\x1c\x85\xa0ÉßİΣ漢😀\u0301\u0316\u030c\u1100\u1161\u11a8",
    *[
        "'re",
        "'ll",
        "the ",
        "Word,",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ],
]
RUNS = st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 40, 300]))
TEXTS = st.lists(RUNS, max_size=30).map(
    lambda runs: "".join(fragment * count for fragment, count in runs)
)


@cache
def both(name: str) -> tuple[Tokenizer, ColumnTokenizer]:
    path = tokenizer_path(name)
    return Tokenizer.from_file(path), ColumnTokenizer.from_file(path)


def encode_with_library(name: str, text: str | None) -> list[int]:
    return both(name)[0].encode(text or "", add_special_tokens=False).ids


def encode_with_tree(
    name: str, text: str, leaf_chars: int, recorded_chunks: list[str] | None = None
) -> list[int]:
    def encode(chunks: list[str]) -> list[np.ndarray]:
        if recorded_chunks is not None:
            recorded_chunks.extend(chunks)
        return [ids.values.to_numpy() for ids in both(name)[1].encode(pa.array(chunks))]

    leaves = split_into_leaves(text, leaf_chars)
    bounds = pairwise(accumulate(map(len, leaves), initial=0))
    spans = [
        EncodedSpan(text, *offsets, ids) for offsets, ids in zip(bounds, encode(leaves))
    ]
    return merge_trees([spans], encode)[0].tolist()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, database=None, max_examples=150)
@given(text=TEXTS, leaf_chars=st.sampled_from([7, 100, 500]))
def test_tree_encoding_matches_library_for_any_text_and_leaf_size(
    name, text, leaf_chars
):
    assert encode_with_tree(name, text, leaf_chars) == encode_with_library(name, text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize(
    "unit",
    ["a", "ab", "=", " ", "'s", "<|endoftext|>", LONG_COMBINING_SEQUENCE],
    ids=len,
)
def test_merge_windows_expand_over_long_repeated_sequences(name, unit):
    text = (unit * 5003)[:5003] + "x"
    assert encode_with_tree(name, text, 600) == encode_with_library(name, text)


def test_typical_text_reencodes_only_small_boundary_windows():
    text = " ".join(generate_words(random.Random(2), 8000))
    recorded_chunks = []
    assert encode_with_tree(
        TOKENIZER_FILES[0], text, 4096, recorded_chunks
    ) == encode_with_library(TOKENIZER_FILES[0], text)
    assert max(map(len, recorded_chunks)) <= 4096
    assert sum(map(len, recorded_chunks)) < 1.2 * len(text)


def test_encoding_matches_library_after_word_cache_eviction(monkeypatch):
    monkeypatch.setattr("tillhouse.llm.tokenizer.REMEMBERED_WORDS", 100)
    texts = [f"{chr(code)}. X{chr(code)}y! {chr(code)}" for code in range(0x250)]
    tokenizer = ColumnTokenizer.from_file(tokenizer_path(TOKENIZER_FILES[0]))
    for _ in range(2):
        encoded = tokenizer.encode(pa.array(texts)).to_pylist()
        assert encoded == [
            encode_with_library(TOKENIZER_FILES[0], text) for text in texts
        ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_round_trip_matches_library_for_every_row(spark, name):
    long_text, other_text = (
        " ".join(generate_words(random.Random(seed), 3000)) for seed in (3, 4)
    )
    rows = [
        (None, long_text),
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (3, other_text),
        (4, " " * 5000),
    ]
    rows += [(5, "Short <|endoftext|> text."), (6, "é" * 700)]
    encoder = TreeEncoder(spark, tokenizer_path(name), leaf_chars=1000)
    encoded_df = encoder.encode(
        with_conflicting_columns(make_documents_with_ids(spark, rows)), round_trip=True
    )
    expected_ids = [(doc_id, encode_with_library(name, text)) for doc_id, text in rows]
    expected = [
        (*row, both(name)[0].decode(row[1], skip_special_tokens=False))
        for row in expected_ids
    ]
    assert sorted(values(encoded_df), key=str) == sorted(expected, key=str)


def test_handles_empty_input_and_invalid_token_ids(spark):
    encoder = TreeEncoder(spark, tokenizer_path(TOKENIZER_FILES[0]))
    assert encoder.encode(make_documents(spark, [])).isEmpty()
    invalid_df = make_df(
        spark, "ids array<int>", [(None,), ([],), ([-1, 320, None, 10**6],)]
    )
    assert values(invalid_df.select(encoder.decode("ids").alias("text"))) == [
        ("",),
        ("",),
        ("a</w>",),
    ]
