"""A linear-chain conditional random field (CRF) that labels each word with its language.

Each line is one sequence. A word's emission scores come from its prefixes, suffixes, byte n-grams
and lexicon membership. Learned transition scores model language switches between adjacent words,
so ambiguous words are resolved from their context.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    byte_lengths,
    concat_bytes,
    list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    struct_array,
)
from tillhouse.llm.crf import forward_backward
from tillhouse.llm.words import LETTERS, PADDING, TokenizedTexts, leading_bytes

UNDETERMINED = "und"

FEATURE_BITS = 18
NGRAM_BYTES = (2, 3, 4)
AFFIX_BYTES = (1, 2, 3, 4, 5)
# Minimum occurrences in a language's sample for a word to be included in its lexicon.
LEXICON_MIN_COUNT = 3

_EPOCHS = 3
_SEQUENCES_PER_BATCH = 128
_LEARNING_RATE = 0.1
_TRANSITION_LEARNING_RATE = 0.5
# Fraction of training sequences extended with another passage, possibly in a different language.
_SPLICED_FRACTION = 0.5


@dataclass(frozen=True)
class _Tokens:
    """Tokens containing a letter. ``numbers`` indexes ``words`` and ``form_of`` indexes ``forms``."""

    words: TokenizedTexts
    numbers: np.ndarray
    form_of: np.ndarray
    forms: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> _Tokens:
        words = TokenizedTexts.split(texts, LETTERS)
        encoded = pa.array(words.hashes()).dictionary_encode()
        form_idx = encoded.indices.to_numpy()
        example_idx = np.zeros(len(encoded.dictionary), np.int64)
        example_idx[form_idx] = np.arange(len(form_idx))
        forms = pc.utf8_lower(words.spelled(example_idx).cast(pa.string()))
        has_letter = pc.match_substring_regex(forms, r"\pL").to_numpy(
            zero_copy_only=False
        )
        word_idx = np.flatnonzero(has_letter[form_idx])
        return cls(words, word_idx, form_idx[word_idx], forms)

    def per_text(self) -> np.ndarray:
        return np.diff(np.searchsorted(self.numbers, self.words.offsets))

    def per_line(self) -> np.ndarray:
        line_ends = np.flatnonzero(
            np.frombuffer(self.words.data, np.uint8) == ord("\n")
        )
        return np.diff(
            np.searchsorted(self.words.starts[self.numbers], line_ends), prepend=0
        )


@dataclass(frozen=True)
class LanguageTagger:
    """A trained CRF. ``listed[language, w]`` is true if that language's lexicon has ``lexicon[w]``."""

    languages: list[str]
    lexicon: pa.Array
    listed: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, passages: pa.Array, labels: list[str], seed: int = 0
    ) -> LanguageTagger:
        """Fit by maximum conditional likelihood on passages spliced into code-switched sequences."""
        languages, passage_labels = np.unique(
            np.array(labels, object), return_inverse=True
        )
        tokens = _Tokens.of(passages)
        num_languages = len(languages)
        token_labels = np.repeat(passage_labels, tokens.per_text())

        encoded_forms = tokens.forms.dictionary_encode()
        word_counts = np.zeros((num_languages, len(encoded_forms.dictionary)), np.int32)
        np.add.at(
            word_counts,
            (token_labels, encoded_forms.indices.to_numpy()[tokens.form_of]),
            1,
        )
        in_lexicon = word_counts >= LEXICON_MIN_COUNT
        in_any_lexicon = in_lexicon.any(axis=0)
        tagger = cls(
            languages.tolist(),
            encoded_forms.dictionary.filter(in_any_lexicon),
            in_lexicon[:, in_any_lexicon],
            np.zeros((num_languages, 2**FEATURE_BITS + num_languages), np.float32),
            np.zeros((num_languages, num_languages)),
        )
        tagger._train(tokens, token_labels, np.random.default_rng(seed))
        return tagger

    def tag(self, texts: pa.Array) -> pa.Array:
        """Return each text's dominant ``lang``, that language's ``score``, and its ``spans``."""
        tokens = _Tokens.of(
            texts if self.languages else pa.nulls(len(texts), pa.string())
        )
        counts = tokens.per_text()
        text_idx = lengths_to_parent_indices(counts)
        marginals = self._marginals(tokens) if len(text_idx) else np.zeros((1, 0))
        expected = np.stack(
            [np.bincount(text_idx, probs, len(texts)) for probs in marginals]
        )
        names = pa.array([*self.languages, UNDETERMINED])

        labels = marginals.argmax(axis=0)
        is_span_start = (np.diff(labels, prepend=-1) != 0) | (
            np.diff(text_idx, prepend=-1) != 0
        )
        text_starts = tokens.words.text_starts[text_idx[is_span_start]]
        spans = struct_array(
            lang=names.take(labels[is_span_start]),
            start=tokens.words.starts[tokens.numbers[is_span_start]] - text_starts,
            end=tokens.words.ends[tokens.numbers[np.roll(is_span_start, -1)]]
            - text_starts,
        )
        return struct_array(
            lang=names.take(
                np.where(counts > 0, expected.argmax(axis=0), len(self.languages))
            ),
            score=np.clip(expected.max(axis=0) / np.maximum(counts, 1), 0.0, 1.0),
            spans=list_array(
                lengths_to_offsets(
                    np.bincount(text_idx[is_span_start], minlength=len(texts))
                ),
                spans,
            ),
        )

    def _marginals(self, tokens: _Tokens) -> np.ndarray:
        scores = np.zeros((len(self.languages), len(tokens.forms)))
        for form_idx, feature_ids in self._features(tokens.forms):
            scores += self._scores(form_idx, feature_ids, len(tokens.forms))
        emissions = scores.take(tokens.form_of, axis=1)
        return forward_backward(
            emissions, tokens.per_line(), self.transitions
        ).marginals

    def _scores(
        self, form_idx: np.ndarray, feature_ids: np.ndarray, num_forms: int
    ) -> np.ndarray:
        return np.stack(
            [np.bincount(form_idx, row[feature_ids], num_forms) for row in self.weights]
        )

    def _features(self, forms: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (indices into ``forms``, feature ids) for each feature type."""
        data = concat_bytes(forms) + PADDING
        lengths = byte_lengths(forms)
        starts = lengths_to_offsets(lengths)[:-1]

        def hash_features(
            feature_type: int, offsets: np.ndarray, size: int
        ) -> np.ndarray:
            tagged = leading_bytes(data, offsets, size) | np.uint64(feature_type << 56)
            return ((tagged * GOLDEN_GAMMA) >> (64 - FEATURE_BITS)).view(np.int64)

        for size in NGRAM_BYTES:
            ngram_counts = np.maximum(lengths - size + 1, 0)
            yield lengths_to_parent_indices(ngram_counts), hash_features(
                0, concat_ranges(starts, ngram_counts), size
            )
        for size in AFFIX_BYTES:
            form_idx = np.flatnonzero(lengths >= size)
            yield form_idx, hash_features(1, starts[form_idx], size)
            yield form_idx, hash_features(
                2, starts[form_idx] + lengths[form_idx] - size, size
            )
        lexicon_idx = pc.index_in(forms, self.lexicon).fill_null(-1).to_numpy()
        known_idx = np.flatnonzero(lexicon_idx >= 0)
        language_idx, match_idx = np.nonzero(self.listed[:, lexicon_idx[known_idx]])
        yield known_idx[match_idx], 2**FEATURE_BITS + language_idx

    def _train(
        self, tokens: _Tokens, token_labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train with mini-batch Adagrad. The gradient is observed minus expected feature counts."""
        weight_grad_sq = np.ones_like(self.weights)
        transition_grad_sq = np.ones_like(self.transitions)
        for token_idx, lengths in _training_batches(tokens.per_text(), rng):
            forms = tokens.forms.take(tokens.form_of[token_idx])
            form_idx, feature_ids = map(np.concatenate, zip(*self._features(forms)))
            scores = self._scores(form_idx, feature_ids, len(token_idx))
            posterior = forward_backward(scores, lengths, self.transitions)

            labels = token_labels[token_idx]
            residuals = -posterior.marginals
            residuals[labels, np.arange(len(token_idx))] += 1
            active, inverse = np.unique(feature_ids, return_inverse=True)
            gradient = np.stack(
                [np.bincount(inverse, row[form_idx]) for row in residuals]
            )
            weight_grad_sq[:, active] += gradient**2
            self.weights[:, active] += (
                _LEARNING_RATE * gradient / np.sqrt(weight_grad_sq[:, active])
            )

            next_idx = np.delete(
                np.arange(len(token_idx)), lengths_to_offsets(lengths)[:-1]
            )
            gradient = -posterior.steps
            np.add.at(gradient, (labels[next_idx - 1], labels[next_idx]), 1)
            transition_grad_sq += gradient**2
            self.transitions[:] += (
                _TRANSITION_LEARNING_RATE * gradient / np.sqrt(transition_grad_sq)
            )


def _training_batches(
    passage_lengths: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (token indices, sequence lengths) for each mini-batch of shuffled passages."""
    starts = lengths_to_offsets(passage_lengths)
    non_empty = np.flatnonzero(passage_lengths)
    # Use smaller batches for a small sample, so that it still produces enough gradient updates.
    batch_size = int(np.clip(len(non_empty) // 32, 4, _SEQUENCES_PER_BATCH))
    for _ in range(_EPOCHS):
        shuffled = rng.permutation(non_empty)
        for offset in range(0, len(shuffled), batch_size):
            batch = shuffled[offset : offset + batch_size]
            is_sequence_start = rng.random(len(batch)) >= _SPLICED_FRACTION
            is_sequence_start[0] = True
            lengths = np.add.reduceat(
                passage_lengths[batch], np.flatnonzero(is_sequence_start)
            )
            yield concat_ranges(starts[batch], passage_lengths[batch]), lengths
