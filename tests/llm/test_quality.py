from __future__ import annotations

import random

import numpy as np
import pytest

from seatwise.llm.quality import (
    NUM_FEATURES,
    QualitySettings,
    drop_low_quality,
    fit_quality,
    forward,
    compute_gradients,
    score_quality,
)
from seatwise.session import create_literal_df
from tests.llm.corpus import documents, generate_text

LABELS_SCHEMA = "doc_id long, quality int"


def generate_spam(rng):
    """Generate synthetic, deliberately corrupted text."""
    return "".join(f"{word.upper()}!!$ " for word in generate_text(rng, 50).split())


def generate_text_with_spam(rng, words_before, words_after):
    return f"{generate_text(rng, words_before)} {generate_spam(rng)}{generate_text(rng, words_after)}"


def generate_examples(rng, count):
    """Generate clean documents for odd ids and documents with one spam passage for even ids."""
    lengths = [(rng.randint(0, 400), rng.randint(0, 400)) for _ in range(count)]
    return [
        (
            n,
            (
                generate_text(rng, sum(pair) + 50)
                if n % 2
                else generate_text_with_spam(rng, *pair)
            ),
        )
        for n, pair in enumerate(lengths)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_examples(random.Random(1), 300)
    labels = [(doc_id, doc_id % 2) for doc_id, _ in rows] + [
        (None, 1),
        (3, None),
        (3, 1),
        (999, 0),
        (4, 7),
    ]
    return fit_quality(
        documents(spark, [*rows, rows[0], (None, None)]),
        create_literal_df(spark, labels, LABELS_SCHEMA),
    )


def test_classifies_held_out_documents(spark, model):
    scores = score_quality(
        documents(spark, generate_examples(random.Random(2), 200)), model
    ).collect()
    assert np.mean([(row.score >= 0.3) == row.doc_id % 2 for row in scores]) >= 0.97


def test_attention_peaks_on_trailing_spam_passage(spark, model):
    [row] = score_quality(
        documents(spark, [(1, generate_text_with_spam(random.Random(3), 900, 0))]),
        model,
    ).collect()
    assert (
        row.score < 0.3
        and row.top_passage == row.n_passages - 1
        and row.top_attention > 3 / row.n_passages
    )


def test_scores_and_filters_edge_case_rows(spark, model):
    rng = random.Random(4)
    clean_text = generate_text(rng, 200)
    long_text = generate_text(rng, 100_000)
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (None, clean_text),
            (3, clean_text),
            (3, clean_text),
            (4, long_text),
            (5, generate_spam(rng)),
        ],
    )
    rows = score_quality(docs_df, model).collect()
    assert (
        all(0 <= row.score <= 1 for row in rows)
        and rows[5].n_passages == len(long_text.encode()) // 512 + 1
    )
    assert (
        rows[0].score == rows[1].score
        and rows[2].score == rows[3].score == rows[4].score
    )
    filtered_df = drop_low_quality(docs_df.filter("length(text) > 0"), model)
    assert filtered_df.columns == docs_df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [None, 3, 3, 4]
    assert score_quality(documents(spark, []), model).collect() == []


def test_model_fit_without_labels_scores_one_half(spark):
    docs_df = documents(spark, [(1, "text"), (2, None)])
    untrained_model = fit_quality(docs_df, create_literal_df(spark, [], LABELS_SCHEMA))
    assert {row.score for row in score_quality(docs_df, untrained_model).collect()} == {
        0.5
    }


def test_training_sample_is_independent_of_partitioning_and_row_order(
    spark, cluster_like
):
    rows = generate_examples(random.Random(5), 60)
    settings = QualitySettings(max_documents=20, max_bag=3, steps=20)
    labels = [(doc_id, doc_id % 2) for doc_id, _ in rows]
    baseline_model = fit_quality(
        documents(spark, rows, 1),
        create_literal_df(spark, labels, LABELS_SCHEMA),
        settings,
    )
    reordered_model = fit_quality(
        documents(cluster_like, rows[::-1]),
        create_literal_df(cluster_like, labels, LABELS_SCHEMA),
        settings,
    )
    assert all(
        np.array_equal(baseline_model.weights[name], reordered_model.weights[name])
        for name in baseline_model.weights
    )


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(6)
    weights = {
        name: rng.normal(0, 0.3, value.shape) for name, value in model.weights.items()
    }
    passages = rng.normal(0, 0.3, (7, NUM_FEATURES))
    bag_offsets = np.array([0, 1, 4, 7])
    targets = np.array([1.0, 0.0, 1.0])

    def compute_loss(name, delta):
        score = forward(
            {**weights, name: weights[name] + delta}, passages, bag_offsets
        )["score"]
        return -np.mean(targets * np.log(score) + (1 - targets) * np.log(1 - score))

    for name, gradient in compute_gradients(
        weights, passages, bag_offsets, targets
    ).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)
