from __future__ import annotations

import math
import random
from itertools import pairwise, product

import numpy as np
import pytest

from seatwise.llm.language import (
    PackedSequences,
    LanguageSettings,
    fit_languages,
    identify_languages,
)
from seatwise.session import create_literal_df
from tests.llm.corpus import SYLLABLES, documents, generate_text

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    doc_counts = {"south": 200, "north": 30, "east": 5}
    rows = [
        (lang, generate_text(rng, 80, lang))
        for lang, count in doc_counts.items()
        for _ in range(count)
    ]
    rows += [(None, "ka ko"), ("south", None), ("digits", "123"), rows[0]]
    return fit_languages(
        create_literal_df(spark, rows, LABELLED_SCHEMA),
        LanguageSettings(max_documents=40, steps=60),
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(2)
    offsets = np.array([0, 2, 2, 7, 8, 11])
    emissions = rng.random((11, 3))
    transitions = rng.random((3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        weights = {
            path: math.prod(emissions[start + n, label] for n, label in enumerate(path))
            * math.prod(transitions[transition] for transition in pairwise(path))
            for path in product(range(3), repeat=end - start)
        }
        for path, weight in weights.items():
            probability = weight / sum(weights.values())
            marginals[np.arange(start, end), list(path)] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    sequences = PackedSequences(offsets)
    actual_marginals, forward = sequences.forward_backward(
        emissions[sequences.order], transitions
    )
    assert actual_marginals[sequences.place] == pytest.approx(marginals)
    assert sequences.expected_transitions(
        actual_marginals, forward, transitions
    ) == pytest.approx(transition_counts)


def test_identifies_language_of_unseen_documents(spark, model):
    rng = random.Random(3)
    languages = rng.choices(list(SYLLABLES), k=150)
    docs_df = documents(
        spark,
        enumerate(
            generate_text(rng, rng.randint(3, 60), lang).title() for lang in languages
        ),
    )
    assert [
        row.lang for row in identify_languages(docs_df, model).collect()
    ] == languages
    assert model.languages == sorted(SYLLABLES)


def test_self_transitions_have_highest_learned_weight(model):
    assert (model.weights["transitions"].argmax(axis=1) == np.arange(3)).all()


def test_segments_code_switched_text_into_spans(spark, model):
    rng = random.Random(4)
    segments = [
        (lang, generate_text(rng, n_words, lang))
        for lang, n_words in (("north", 10), ("east", 8), ("south", 22))
    ]
    text = "😀 " + ", 12 ".join(segment for _, segment in segments)
    _, row = identify_languages(
        documents(spark, [(0, "ñaña"), (1, text)], partitions=1), model
    ).collect()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == segments
    assert (row.lang, row.score) == ("south", pytest.approx(22 / 40, abs=0.03))


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(5)
    long_text = (
        f"{generate_text(rng, 10_000, 'south')} {generate_text(rng, 15_000, 'north')}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ² - ́"),
        (None, "lama"),
        (4, "lama"),
        (4, "lama"),
        (5, long_text),
    ]
    predictions = identify_languages(
        documents(spark, [*rows, (6, "漢字")]), model
    ).collect()
    assert [(row.lang, row.score, row.spans) for row in predictions[:3]] == [
        ("und", 0, [])
    ] * 3
    assert [row.lang for row in predictions[3:7]] == ["south"] * 3 + [
        "north"
    ] and predictions[7].lang in SYLLABLES
    assert all(0 <= row.score <= 1 for row in predictions)
    assert identify_languages(documents(spark, []), model).collect() == []


def test_empty_training_set_yields_undetermined_language(spark):
    empty_model = fit_languages(create_literal_df(spark, [], LABELLED_SCHEMA))
    assert [
        row.lang
        for row in identify_languages(
            documents(spark, [(1, "two words")]), empty_model
        ).collect()
    ] == ["und"]
