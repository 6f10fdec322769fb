from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from seatwise.errors import JobError
from seatwise.llm.mixing import MixSettings, fit_domains, fit_mixture
from seatwise.session import create_literal_df
from tests.llm.corpus import documents, generate_text

LABELLED_SCHEMA = "source string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (source, generate_text(rng, 100, source))
        for source in ("east", "north", "south")
        for _ in range(80)
    ]
    return fit_domains(
        create_literal_df(
            spark, [*rows, rows[0], (None, "la"), ("west", None)], LABELLED_SCHEMA
        ),
        "source",
        200,
    )


@pytest.fixture(scope="module")
def sources():
    return random.Random(2).choices(["east", "north", "south"], [1, 2, 7], k=900)


@pytest.fixture(scope="module")
def corpus(spark, sources):
    rng = random.Random(3)
    single_domain = [
        generate_text(rng, rng.randint(60, 140), source) for source in sources
    ]
    mixed_domain = [
        f"{generate_text(rng, n, 'south')} {generate_text(rng, 100 - n, 'north')}"
        for n in range(10, 90, 2)
    ]
    return documents(spark, enumerate(single_domain + mixed_domain))


def test_expected_and_sampled_tokens_match_targets(model, corpus, sources):
    mixture = fit_mixture(
        corpus, model, MixSettings({"east": 3, "north": 5, "south": 2}, tokens=60_000)
    )
    rows = mixture.rates().collect()
    expected_tokens = sum(
        row.rate * row.n_tokens * np.array(row.posterior) for row in rows
    )
    assert expected_tokens == pytest.approx([18e3, 30e3, 12e3], abs=6)
    assert min(row.rate for row in rows) >= 0 and all(
        abs(row.n_copies - row.rate) < 1 for row in rows
    )

    resampled_df = mixture.resample(corpus)
    copies = Counter(row.doc_id for row in resampled_df.collect())
    assert resampled_df.columns == corpus.columns and copies == Counter(
        {row.doc_id: row.n_copies for row in rows}
    )
    by_source = Counter(
        sources[doc_id] for doc_id in copies.elements() if doc_id < len(sources)
    )
    assert [
        by_source[domain] / by_source.total() for domain in model.domains
    ] == pytest.approx([0.3, 0.5, 0.2], abs=0.05)


def test_rates_match_local_projected_descent_with_active_lower_bound(
    model, corpus, caplog
):
    mixture = fit_mixture(
        corpus, model, MixSettings({"east": 1, "north": 1}, max_steps=6)
    )
    rows = mixture.rates().collect()
    posterior = np.array([row.posterior for row in rows])
    token_counts = np.array([row.n_tokens for row in rows])
    domain_tokens = posterior.T * token_counts
    rates = np.ones(len(rows))
    for _ in range(6):
        rates = np.maximum(
            rates
            + posterior
            @ np.linalg.solve(
                domain_tokens @ posterior, mixture.targets - domain_tokens @ rates
            ),
            0,
        )
    assert [row.rate for row in rows] == pytest.approx(rates, abs=1e-3) and (
        rates == 0
    ).sum() > 300
    assert "instead of" in caplog.text


def test_default_weights_are_sqrt_of_observed_proportions(model, corpus):
    mixture = fit_mixture(corpus, model)
    observed = sum(
        row.n_tokens * np.array(row.posterior) for row in mixture.rates().collect()
    )
    assert mixture.expected == pytest.approx(
        observed.sum() * observed**0.5 / (observed**0.5).sum(), rel=1e-3
    )


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(4)
    east_text = generate_text(rng, 9000, "east")
    north_text = generate_text(rng, 9000, "north")
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (None, east_text),
            (3, north_text),
            (3, north_text),
            (4, generate_text(rng, 100_000)),
        ],
    )
    rows = sorted(
        fit_mixture(docs_df, model).rates().collect(), key=lambda row: row.doc_id or 0
    )
    assert [row.n_tokens for row in rows] == [9000, 0, 0, 9000, 9000, 100_000]
    assert rows[3] == rows[4] and rows[0].rate > 1 > rows[5].rate


def test_handles_empty_inputs(spark, model):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, "some words")])
    assert fit_mixture(empty_df, model).resample(empty_df).collect() == []
    empty_model = fit_domains(create_literal_df(spark, [], LABELLED_SCHEMA), "source")
    assert [
        (row.domain, row.n_copies)
        for row in fit_mixture(docs_df, empty_model).rates().collect()
    ] == [("unknown", 1)]


@pytest.mark.parametrize(
    "weights", [{"west": 1}, {"east": 0}, {"east": 2, "north": -1}]
)
def test_rejects_invalid_weights(spark, model, weights):
    with pytest.raises(JobError):
        fit_mixture(documents(spark, [(1, "la")]), model, MixSettings(weights))
