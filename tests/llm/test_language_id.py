"""Tests for exact CRF posteriors and word-level language tagging on synthetic languages."""

from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.builders import make_df, values
from tests.llm.corpora import (
    make_documents,
    generate_words,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tillhouse.llm.crf import forward_backward
from tillhouse.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_tagger,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {
    "north": "sk ru ve ol ha",
    "south": "ba ñi co ta mé",
    "east": "жи ва ко ны ле",
}


def generate_sentence(lang: str, num_words: int, seed: int = 0) -> str:
    return " ".join(generate_words(random.Random(seed), num_words, SYLLABLES[lang]))


@pytest.fixture(scope="module")
def labelled(spark):
    """Return labelled training documents in which all languages share the word "ok"."""
    rows = [
        (
            i,
            f"{generate_sentence(lang, 20, i)} ok {generate_sentence(lang, 20, -i)}",
            lang,
        )
        for i, lang in enumerate([*SYLLABLES] * 150, start=1)
    ]
    edge_cases = [
        (None, generate_sentence("north", 5), "north"),
        (0, "zzz", None),
        (0, None, "x"),
        (0, "12", "y"),
    ]
    return with_conflicting_columns(
        make_df(spark, LABELLED_SCHEMA, rows + edge_cases + edge_cases)
    )


@pytest.fixture(scope="module")
def tagger(labelled):
    return train_language_tagger(labelled)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 3])
    scores = rng.normal(size=(3, 12))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((3, 12))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise([0, *np.cumsum(lengths)]):
        paths = [list(path) for path in product(range(3), repeat=end - start) if path]
        positions = np.arange(start, end)
        emissions = [scores[path, positions].sum() for path in paths]
        weights = np.exp(
            np.add(emissions, [transitions[p[:-1], p[1:]].sum() for p in paths])
        )
        for path, weight in zip(paths, weights / weights.sum()):
            marginals[path, positions] += weight
            np.add.at(transition_counts, (path[:-1], path[1:]), weight)
    posterior = forward_backward(scores, lengths, transitions)
    assert posterior.marginals == pytest.approx(marginals)
    assert posterior.steps == pytest.approx(transition_counts)


def test_forward_backward_is_stable_on_long_sequence_with_extreme_scores():
    scores = np.random.default_rng(1).normal(0, 1000, (4, 5000))
    marginals = forward_backward(scores, np.array([5000]), 8 * np.eye(4)).marginals
    assert marginals.sum(axis=0) == pytest.approx(np.ones(5000))


def test_learned_transitions_prefer_same_language(tagger):
    assert tagger.languages == ["east", "north", "south"]
    assert tagger.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_code_switched_text_is_split_at_language_boundaries(spark, tagger):
    parts = [
        (
            lang,
            f"{generate_sentence(lang, num_words, 1000)} ok {generate_sentence(lang, num_words, 1001)}",
        )
        for lang, num_words in (("south", 3), ("east", 8), ("north", 2))
    ]
    text = ", ".join(part for _, part in parts)
    (row,) = identify_languages(make_documents(spark, [text.upper()]), tagger).collect()
    assert [
        (lang, text.encode()[start:end].decode()) for lang, start, end in row.spans
    ] == parts
    assert (row.lang_pred, row.score) == ("east", pytest.approx(17 / 29, abs=0.02))


def test_long_text_is_not_truncated(spark, tagger):
    text = (
        f"{generate_sentence('north', 50)}\n" * 4000
        + f"{generate_sentence('south', 50)}\n" * 4100
    )
    assert values(
        identify_languages(make_documents(spark, [text]), tagger), "lang_pred"
    ) == [("south",)]


def test_texts_without_letters_are_undetermined(spark, tagger):
    predictions_df = identify_languages(
        make_documents(spark, [None, "", " 12 -- 😀 €\n", "漢"]), tagger
    )
    *undetermined, (_, lang, score) = values(
        predictions_df, "doc_id", "lang_pred", "score"
    )
    assert undetermined == [(i, "und", 0.0) for i in range(3)]
    assert lang in SYLLABLES and 0 < score < 1


def test_filter_keeps_rows_with_dominant_language_and_all_columns(spark, tagger):
    mixed_text = " ".join(generate_sentence(lang, 10) for lang in SYLLABLES)
    rows = [(1, generate_sentence("north", 3))] * 2 + [
        (None, generate_sentence("east", 9)),
        (2, mixed_text),
        (3, None),
    ]
    df = with_conflicting_columns(make_documents_with_ids(spark, rows))
    filtered_df = filter_by_language(df, tagger)
    assert filtered_df.columns == df.columns
    assert values(filtered_df, "doc_id") == [(None,), (1,), (1,)]
    assert values(filter_by_language(df, tagger, languages=["east"]), "doc_id") == [
        (None,)
    ]


def test_training_is_independent_of_partitioning(labelled):
    tagger_a, tagger_b = (
        train_language_tagger(labelled.repartition(count), 40) for count in (1, 3)
    )
    assert (tagger_a.weights == tagger_b.weights).all()


def test_untrained_tagger_predicts_undetermined_and_drops_only_texts_without_letters(
    spark, tagger
):
    untrained_tagger = train_language_tagger(make_df(spark, LABELLED_SCHEMA, []))
    df = make_documents(spark, ["abc", "1"])
    assert (
        values(identify_languages(df, untrained_tagger), "lang_pred") == [("und",)] * 2
    )
    assert values(filter_by_language(df, untrained_tagger), "text") == [("abc",)]
    assert identify_languages(make_documents(spark, []), tagger).isEmpty()
