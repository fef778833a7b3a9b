"""Tests that Bloom filter language model scores approximate those from exact n-gram counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.builders import values
from tests.llm.corpora import (
    make_documents,
    generate_words,
    split_words,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tillhouse.llm.count_filter import (
    LEVEL_COUNTS,
    CountFilter,
    Segment,
    quantize_counts,
)
from tillhouse.llm.language_model import score_documents, train_language_model

END_TOKEN = " end "
PRIOR = 5.0


def generate_markov_texts(count: int, seed: int) -> list[str]:
    """Generate texts from a Markov chain in which each word has three possible successors."""
    vocabulary = sorted(set(generate_words(random.Random(0), 300)))
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        word_ids = [rng.randrange(len(vocabulary))]
        for _ in range(rng.randint(20, 60)):
            word_ids.append((7 * word_ids[-1] + rng.randrange(3)) % len(vocabulary))
        texts.append(" ".join(vocabulary[word_id] for word_id in word_ids))
    return texts


TRAINING_TEXTS = [*generate_markov_texts(300, 1), None, "", "Twice said", "twice said"]


def tokens_of(text: str | None) -> tuple[str, ...]:
    return (END_TOKEN, *split_words(text), END_TOKEN)


def brute_force_score(text: str | None, counts: Counter) -> tuple:
    def quantized_count(ngram: tuple) -> float:
        return LEVEL_COUNTS[quantize_counts(counts[ngram])]

    unigrams = [ngram for ngram in counts if len(ngram) == 1]
    smoothing_mass = 0.5 * (len(unigrams) + 1)
    tokens = tokens_of(text)
    total = sum(counts[unigram] for unigram in unigrams)
    quantized_total = round(sum(map(quantized_count, unigrams)))
    base_score = score = 0.0
    for i in range(1, len(tokens)):
        base_score += math.log10(
            (counts[tokens[i : i + 1]] + 0.5) / (total + smoothing_mass)
        )
        prob = (quantized_count(tokens[i : i + 1]) + 0.5) / (
            quantized_total + smoothing_mass
        )
        for start in range(i - 1, max(i - 3, -1), -1):
            ngram_count = quantized_count(tokens[start : i + 1])
            context_count = quantized_count(tokens[start:i])
            prob = (ngram_count + PRIOR * prob) / (context_count + PRIOR)
        score += math.log10(prob)
    return (
        len(tokens) - 1,
        sum((token,) in counts for token in tokens[1:]),
        base_score,
        score,
    )


@pytest.fixture(scope="module")
def model(spark):
    training_df = with_conflicting_columns(make_documents(spark, TRAINING_TEXTS))
    return train_language_model(
        training_df, order=3, prior=PRIOR, segment_text_bytes=10_000
    )


def test_count_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(0)
    keys, absent_keys = np.sort(rng.integers(2**64, size=(2, 50_000), dtype=np.uint64))
    counts = rng.zipf(1.7, len(keys))
    count_filter = CountFilter.assemble(1, [Segment.build(0, keys, counts)])
    level_errors = count_filter.levels(keys) - quantize_counts(counts)
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.005
    assert (count_filter.levels(absent_keys) > 0).mean() < 0.005
    assert LEVEL_COUNTS[quantize_counts(counts)] == pytest.approx(counts, rel=0.23)
    assert (count_filter.exact_counts(keys) == np.where(keys % 2, counts, 0)).all()


def test_scores_match_brute_force(spark, model):
    counts = Counter(
        tokens[start : i + 1]
        for tokens in map(tokens_of, TRAINING_TEXTS)
        for i in range(1, len(tokens))
        for start in range(max(i - 2, 0), i + 1)
    )
    texts = [*generate_markov_texts(30, 2), None, "", "never seen", "TWICE\tsaid"]
    scored_rows = values(score_documents(make_documents(spark, texts), model))
    for (_, *actual), text in zip(scored_rows, texts, strict=True):
        *expected_stats, expected_score = brute_force_score(text, counts)
        assert actual[:3] == pytest.approx(expected_stats, rel=1e-12)
        assert actual[3] == pytest.approx(expected_score, abs=0.6)


def test_shuffling_words_lowers_score_but_preserves_base_score(spark, model):
    texts = generate_markov_texts(20, 3)
    shuffled = [
        " ".join(np.random.default_rng(0).permutation(text.split())) for text in texts
    ]
    rows = values(score_documents(make_documents(spark, texts + shuffled), model))
    for (*_, base_score, score), (*_, shuffled_base_score, shuffled_score) in zip(
        rows, rows[20:]
    ):
        assert shuffled_score < base_score < score
        assert shuffled_base_score == pytest.approx(base_score)


def test_shuffle_fallback_matches_broadcast_scores(spark, model):
    rows = [(None, "twice said"), (1, None), (1, None), (2, "ka lo " * 400_000)]
    df = with_conflicting_columns(
        make_documents_with_ids(
            spark, [*rows, *enumerate(generate_markov_texts(500, 4), start=3)]
        )
    )
    fallback_df = score_documents(
        df, model, broadcast_bytes=0, segment_text_bytes=100_000
    )
    assert values(fallback_df) == values(score_documents(df, model))


@pytest.mark.parametrize("pieces", [3, 1000])
def test_chunked_broadcast_matches_single_broadcast_scores(
    spark, model, monkeypatch, pieces
):
    df = make_documents(spark, [None, "never seen", *generate_markov_texts(50, 5)])
    expected = values(score_documents(df, model))
    monkeypatch.setattr(
        "tillhouse.llm.language_model.PIECE_BYTES", model.size // pieces
    )
    assert model.segments > 3
    assert values(score_documents(df, model)) == expected


@pytest.mark.parametrize("broadcast_bytes", [-1, 10**6])
def test_handles_empty_scoring_or_training_input(spark, model, broadcast_bytes):
    assert score_documents(make_documents(spark, []), model, broadcast_bytes).isEmpty()
    empty_model = train_language_model(make_documents(spark, []))
    scored_df = score_documents(
        make_documents(spark, ["a b"]), empty_model, broadcast_bytes
    )
    assert values(scored_df) == [(0, 3, 0, 0.0, 0.0)]
