"""A tokenizer of the `tokenizers` library, made to work on Arrow columns inside tasks."""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from collections.abc import Callable
from functools import cached_property
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.arrays import (
    byte_lengths,
    concat_bytes,
    list_array,
    list_lengths,
    lengths_to_offsets,
)

# The settings of a tokenizer that lower-cases, drops white space, and parts letters from
# punctuation. Under them, the ids of a text are those of its words, one after the other.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLITS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
# A word with "<" may hold an added token, so it is never taken apart.
_PUNCTUATION = string.punctuation.replace("<", "")
_PLAIN_WORD = f"^[{_LETTERS}]+[{re.escape(_PUNCTUATION)}]*$"
# Small Latin, Greek and Cyrillic letters: those settings neither change nor split a run of them.
_BARE_WORD = "^[a-zß-öø-ÿ\u03ac-\u03ce\u0430-\u045f]+$"

# What a worker remembers: at most so many words, of at most so many characters each.
REMEMBERED_WORDS = 650_000
_MAX_CACHED_WORD_LENGTH = 40
_WORDS_PER_CALL = 4096


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file of a tokenizer, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ColumnTokenizer:
    """Encodes and decodes as the library does, without special tokens, truncation or padding.

    It travels to the workers as the text of its file. Where the tokenizer treats each word on
    its own, a worker asks the library once per word and remembers the answer.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._remembered: dict[str, bytes] = {}

    def __reduce__(self) -> tuple:
        return type(self), (self._definition,)

    @classmethod
    def from_file(cls, path: str) -> ColumnTokenizer:
        return cls(Path(path).read_text(encoding="utf-8"))

    @property
    def vocabulary_size(self) -> int:
        """One more than the greatest id."""
        return max(self._library.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; none for null."""
        texts = texts.cast(pa.string()).fill_null("")
        if not self._is_wordwise:
            encodings = (
                self._library.encode(text, add_special_tokens=False)
                for text in texts.to_pylist()
            )
            return pa.array([each.ids for each in encodings], pa.list_(pa.int32()))
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        ids_of_words = self._word_ids(words.dictionary).take(words.indices)
        word_offsets = lengths_to_offsets(byte_lengths(ids_of_words) // 4)
        ids = np.frombuffer(concat_bytes(ids_of_words), np.int32)
        return list_array(word_offsets[lengths_to_offsets(list_lengths(split))], ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids, special tokens included. Unknown ids are left out."""
        flat = ids.flatten().fill_null(-1).to_numpy()
        known = (flat >= 0) & (flat < len(self._tokens))
        known[known] = self._tokens.is_valid().to_numpy(zero_copy_only=False)[
            flat[known]
        ]
        offsets = lengths_to_offsets(known)[lengths_to_offsets(list_lengths(ids))]
        if self._library.decoder is None:
            return pc.binary_join(
                list_array(offsets, self._tokens.take(flat[known])), " "
            )
        rows = list_array(offsets, flat[known]).to_pylist()
        texts = [self._library.decode(row, skip_special_tokens=False) for row in rows]
        return pa.array(texts, pa.string())

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            map(self._library.id_to_token, range(self.vocabulary_size)), pa.string()
        )

    @cached_property
    def _is_wordwise(self) -> bool:
        settings = json.loads(self._definition)
        return (
            (settings["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
            and (settings["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORDWISE_SPLITS
            and not settings["model"].get("dropout")
            and all(_is_word_safe_token(token) for token in settings["added_tokens"])
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words as bytes. "Word)," is looked up as "word" and "),"."""
        plain = pc.match_substring_regex(words, _PLAIN_WORD)
        stems = pc.if_else(
            plain, pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
        )
        stops = pc.if_else(plain, pc.utf8_ltrim(words, _LETTERS), "")
        return pc.binary_join_element_wise(
            self._recall(stems), self._recall(stops), b""
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary
        ids = pa.array(list(map(self._remembered.get, _as_list(distinct))), pa.binary())
        bare = pc.and_(ids.is_null(), pc.match_substring_regex(distinct, _BARE_WORD))
        others = pc.and_not(ids.is_null(), bare)
        for missing, ask in ((bare, self._ask_model), (others, self._ask_tokenizer)):
            ids = pc.replace_with_mask(
                ids, missing, self._learn(distinct.filter(missing), ask)
            )
        return ids.take(encoded.indices)

    def _learn(
        self, words: pa.Array, ask: Callable[[list[str]], list[bytes]]
    ) -> pa.Array:
        ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            part = words[start : start + _WORDS_PER_CALL]
            if len(self._remembered) + len(part) > REMEMBERED_WORDS:
                self._remembered.clear()
            asked = _as_list(part)
            short = pc.utf8_length(part).to_numpy() <= _MAX_CACHED_WORD_LENGTH
            found = ask(asked)
            self._remembered.update(compress(zip(asked, found), short))
            ids += found
        return pa.array(ids, pa.binary())

    def _ask_model(self, words: list[str]) -> list[bytes]:
        """The ids of bare words. Normalising and splitting them would cost more than merging."""
        in_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        spelled = (word if word.isascii() else in_bytes(word)[0][0] for word in words)
        merged = map(self._library.model.tokenize, spelled)
        return [
            array("i", [token.id for token in tokens]).tobytes() for tokens in merged
        ]

    def _ask_tokenizer(self, words: list[str]) -> list[bytes]:
        encoding = self._library.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32).tobytes()
        bounds = (
            4 * np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        ).tolist()
        return [ids[start:end] for start, end in zip(bounds, bounds[1:])]


def _as_list(words: pa.Array) -> list[str]:
    return words.to_numpy(zero_copy_only=False).tolist()


def _is_word_safe_token(token: dict) -> bool:
    """Whether an added token can match only within one word, and never within a plain one."""
    content = token["content"]
    return "<" in content and content.split() == [content] and not token["single_word"]
