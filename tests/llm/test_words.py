"""Tests for vectorized word splitting and hashing against a regex reference."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import split_words
from tillhouse.llm.batches import slice_by_size
from tillhouse.llm.words import NOT_SPACE, TokenizedTexts

TEXTS = st.lists(st.none() | st.text("aAbÉ😀\x00 \t\n\xa0", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_split_matches_regex_and_hashes_uniquely_identify_words(texts):
    tokenized = TokenizedTexts.split(
        pa.array(["skipped", *texts], pa.string())[1:], NOT_SPACE
    )
    expected = [split_words(text) for text in texts]
    flat_words = [word.encode() for words in expected for word in words]
    assert tokenized.counts.tolist() == [len(words) for words in expected]
    assert tokenized.spelled(np.arange(len(flat_words))).to_pylist() == flat_words
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["x" * i + "y" + "x" * (99 - i) for i in range(100)]
    assert len(set(TokenizedTexts.split(pa.array(variants), NOT_SPACE).hashes())) == 100


def test_slices_cover_all_rows_and_end_after_oversized_row():
    sizes = np.array([4, 4, 1000, 0, 4, 4, 4])
    assert [(part.start, part.stop) for part in slice_by_size(sizes, 12)] == [
        (0, 3),
        (3, 6),
        (6, 7),
    ]
    assert not list(slice_by_size(sizes[:0]))
