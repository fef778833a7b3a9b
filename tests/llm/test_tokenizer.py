"""Tests that the plain-word fast path skips costly `tokenizers` steps and returns the same IDs."""

from __future__ import annotations

import random
import string
from itertools import product
from unittest.mock import Mock

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import generate_words
from tillhouse.llm.tokenizer import ColumnTokenizer, tokenizer_path


@pytest.fixture
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))


@pytest.fixture
def watched(library: Tokenizer, monkeypatch: pytest.MonkeyPatch) -> Mock:
    """Spy on calls from ColumnTokenizer to the underlying library tokenizer."""
    spy = Mock(wraps=library)
    monkeypatch.setattr(ColumnTokenizer, "_library", spy)
    return spy


def assert_same_ids(library: Tokenizer, texts: list[str]) -> None:
    """Assert that token IDs match the library's with both a cold and a warm word cache."""
    tokenizer = ColumnTokenizer(library.to_str())
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    for _ in range(2):
        assert tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_plain_words_are_encoded_once_without_normalization_or_pretokenization(
    library, watched
):
    words = generate_words(random.Random(1), 30_000, "ka lo mi nu ré ßa λό жу")
    assert_same_ids(library, [" ".join(words)])
    assert not any(
        word for call in watched.encode.call_args_list for word in call.args[0]
    )
    assert watched.model.tokenize.call_count == len(set(words))


def test_trailing_punctuation_does_not_reencode_word(library, watched):
    suffixes = ["", ",", "),", '."', "...", "?!"]
    assert_same_ids(
        library, [*map("".join, product(["kalo", "Kalo", "MIRÉ"], suffixes))]
    )
    encode_inputs = [
        word for call in watched.encode.call_args_list for word in call.args[0]
    ]
    assert sorted(encode_inputs) == sorted(suffixes)
    assert watched.model.tokenize.call_count == 2


def test_ids_match_library_across_code_points(library):
    characters = map(chr, range(0x530))
    assert_same_ids(
        library, [f"{c} e{c} {c}e {c}{c} Ka{c}), Ka={c}" for c in characters]
    )


def test_ids_match_library_for_all_punctuation_pairs(library):
    punctuation_pairs = map("".join, product(string.punctuation, repeat=2))
    assert_same_ids(
        library, [f"Kalo{pair} ré{pair}s {pair}mi" for pair in punctuation_pairs]
    )


def test_matches_added_token_spanning_letters_and_punctuation(library):
    library.add_tokens(["lo<>"])
    assert_same_ids(library, ["kalo<> Kalo<>. kalo<|endoftext|>"])


@pytest.mark.parametrize(
    "texts", [[], [""], [" \n"], ["kalo"], ["42"], ["ka" * 5000 + "!" * 99]]
)
def test_ids_match_library_for_few_or_very_long_words(library, texts):
    assert_same_ids(library, texts)
