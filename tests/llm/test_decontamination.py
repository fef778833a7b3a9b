"""Tests that decontamination finds exact benchmark n-gram matches and preserves clean text."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tests.builders import make_df, values
from tests.llm.corpora import (
    make_documents,
    split_words,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import (
    WindowSet,
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PASSAGE = "one two three four five six seven eight nine ten eleven"


def make_benchmark(spark, items):
    return make_df(spark, "item_id bigint, text string", items)


def brute_force_contamination(text, items, window_size):
    words = split_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text, WORD_PATTERN)
        length = min(len(item_words), window_size)
        windows = {
            tuple(item_words[start : start + length])
            for start in range(len(item_words) - length + 1)
        }
        for start in range(len(words) - length + 1 if length else 0):
            if tuple(words[start : start + length]) in windows:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(str(matched_id) for matched_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("broadcast_bytes", [10**6, 150])
def test_hits_match_brute_force_regardless_of_broadcast_size(spark, broadcast_bytes):
    rng = random.Random(1)

    def generate_text(max_words: int) -> str:
        fragments = rng.choices(
            ["a ", "B, ", "é-", "É ", "7\n", "d_"], k=rng.randint(0, max_words)
        )
        return "".join(fragments)

    items = [(item_id, generate_text(7)) for item_id in (*range(30), 3, None)] + [
        (40, None)
    ]
    items = [
        item for item in items if not 0 < len(split_words(item[1], WORD_PATTERN)) < 3
    ]
    texts = [None, "", *[generate_text(60) for _ in range(150)]]
    result_df = find_contamination(
        make_documents(spark, texts), make_benchmark(spark, items), 4, broadcast_bytes
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, 4))
        for doc_id, text in enumerate(texts)
    ]
    assert values(result_df, "doc_id", "n_words", "n_hit", "item_ids") == expected
    assert 20 < sum(row[2] > 0 for row in expected) < 145


def test_windows_do_not_cross_document_boundaries(spark):
    docs = make_documents(
        spark, ["one two three four five", "six seven eight nine ten"]
    ).coalesce(1)
    assert drop_contaminated(docs, make_benchmark(spark, [(1, PASSAGE)])).count() == 2


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    original_window_hashes = decontamination.window_hashes
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda *args: original_window_hashes(*args) * 0,
    )
    windows = WindowSet.of(pa.array(["x", "y"]), pa.array(["a b", "c d"]), 2)
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    hits = windows.hits(
        pa.array(["a d c d", "b a"]),
        pa.nulls(2, pa.list_(pa.string())),
        pa.nulls(2, spans_type),
    )
    assert [(hit["n_hit"], hit["item_ids"]) for hit in hits.to_pylist()] == [
        (2, ["y"]),
        (0, []),
    ]


def test_removes_contaminated_spans_including_at_end_of_long_text(spark):
    filler = "wörd " * 700_000
    texts = [f"Ä: {PASSAGE.upper()}! ö {PASSAGE}", "clean", None, filler + PASSAGE]
    docs = with_conflicting_columns(make_documents(spark, texts))
    clean_df = cut_contaminated_spans(docs, make_benchmark(spark, [(1, PASSAGE)]))
    assert clean_df.columns == docs.columns
    assert values(clean_df, "doc_id", "text") == list(
        enumerate(["Ä: ! ö ", "clean", None, filler])
    )


def test_filters_rows_independently_and_preserves_columns(spark):
    rows = [
        (1, "clean"),
        (1, "clean"),
        (1, PASSAGE),
        (None, "kept"),
        (None, PASSAGE),
        (2, None),
    ]
    docs = with_conflicting_columns(make_documents_with_ids(spark, rows))
    clean_df = drop_contaminated(
        docs, with_conflicting_columns(make_benchmark(spark, [(1, PASSAGE)] * 2))
    )
    assert clean_df.columns == docs.columns
    assert values(clean_df, "doc_id", "text") == [
        (None, "kept"),
        (1, "clean"),
        (1, "clean"),
        (2, None),
    ]


def test_handles_empty_documents_or_benchmark_table(spark):
    assert find_contamination(
        make_documents(spark, []), make_benchmark(spark, [(1, PASSAGE)])
    ).isEmpty()
    result_df = find_contamination(
        make_documents(spark, [PASSAGE]), make_benchmark(spark, [])
    )
    assert values(result_df) == [(0, 11, 0, [], [])]
