"""Resample a corpus to target domain weights using soft domain assignments.

A classifier trained on a labelled table gives document i a posterior ``p[i]`` over the domains. With ``n[i]``
tokens and a sampling rate ``r[i]``, the expected token counts per domain are ``sum(r[i] * n[i] * p[i])``. The
rates are fitted to the target totals by least squares subject to ``r >= 0``, using projected gradient descent.

A gradient step updates each rate by ``p[i] . step``, where ``step`` is a small shared vector. Each iteration is
therefore a single aggregation over the posteriors, rates are recomputed from the steps on demand, and documents
are never partitioned by domain. Tokens are whitespace-delimited words.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_repeat,
    col,
    explode,
    floor,
    from_json,
    get,
    greatest,
    lit,
    posexplode,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from seatwise.errors import JobError
from seatwise.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    from_binary_array,
    offsets_to_segment_ids,
)
from seatwise.llm.learning import Parameters, adam, softmax
from seatwise.llm.runtime import materialize, make_text_udf
from seatwise.llm.words import Words

log = logging.getLogger(__name__)

UNKNOWN_DOMAIN = "unknown"
_WORD_BUCKETS = 512
_REGULARIZATION = 0.1
_RIDGE = 1e-6


@dataclass(frozen=True)
class MixSettings:
    """Target mixture and solver settings.

    ``weights`` are relative, and omitted domains get a weight of zero. If unset, each domain's weight is its
    current share raised to the power ``smoothing``. ``tokens`` is the token budget, defaulting to the corpus
    size. The fit converges when no domain misses its target by more than ``tolerance`` times that budget.
    """

    weights: Mapping[str, float] | None = None
    smoothing: float = 0.5
    tokens: float | None = None
    tolerance: float = 1e-4
    max_steps: int = 60
    seed: int = 42


@dataclass(frozen=True)
class DomainModel:
    """Softmax regression on document-level hashed word frequencies."""

    domains: list[str]
    weights: Parameters

    def membership(self, text: Column | str) -> Column:
        """Return a struct of ``n_tokens`` and ``posterior``, which has one probability per entry in ``domains``."""
        return make_text_udf(
            self._membership, "n_tokens long, posterior array<double>"
        )(text)

    def _membership(self, texts: list[bytes]) -> pa.Array:
        words = Words.of(texts)
        posterior = softmax(
            _compute_word_frequencies(words) @ self.weights["words"]
            + self.weights["bias"]
        ).round(9)
        offsets = np.arange(len(texts) + 1) * len(self.domains)
        return to_struct_array(
            n_tokens=words.counts, posterior=to_list_array(offsets, posterior.ravel())
        )


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates. ``targets`` and ``expected`` are token totals in the order of ``model.domains``."""

    model: DomainModel
    memberships: DataFrame
    first_rate: float
    steps: list[list[float]]
    targets: np.ndarray
    expected: np.ndarray
    seed: int

    def rate(self, posterior: Column) -> Column:
        """Compute a document's sampling rate by replaying the gradient steps, clipping at zero after each one."""

        def apply_step(rate: Column, step: Column) -> Column:
            updated_rate = aggregate(
                zip_with(posterior, step, lambda p, s: p * s),
                rate,
                lambda acc, x: acc + x,
            )
            return greatest(updated_rate, lit(0.0))

        steps = from_json(lit(str(self.steps)), "array<array<double>>")
        return aggregate(steps, lit(self.first_rate), apply_step)

    def rates(self) -> DataFrame:
        """Return ``doc_id, n_tokens``, predicted ``domain`` and ``posterior, rate, n_copies`` for each fitted row."""
        posterior = col("posterior")
        domain = get(
            lit(self.model.domains),
            array_position(posterior, array_max(posterior)).cast("int") - 1,
        )
        with_rates = self.memberships.withColumns(
            {"domain": domain, "rate": self.rate(posterior)}
        )
        n_copies = self._copies(col("rate"), col("row_hash"))
        return with_rates.select(
            "doc_id",
            "n_tokens",
            "domain",
            "posterior",
            "rate",
            n_copies.alias("n_copies"),
        )

    def resample(self, documents: DataFrame) -> DataFrame:
        """Emit each row ``n_copies`` times with all columns unchanged. Requires no shuffle."""
        membership = self.model.membership("text").alias("member")
        scored = documents.select(
            struct("*").alias("row"), _row_hash().alias("row_hash"), membership
        )
        n_copies = self._copies(self.rate(col("member.posterior")), col("row_hash"))
        return scored.select("row", explode(array_repeat(lit(0), n_copies))).select(
            "row.*"
        )

    def _copies(self, rate: Column, row_hash: Column) -> Column:
        """Stochastically round the rate to a copy count. The result is deterministic for a given row and seed."""
        uniform_noise = (
            shiftrightunsigned(xxhash64(row_hash, lit(self.seed)), 32) / 2.0**32
        )
        return floor(rate + uniform_noise).cast("int")


def fit_domains(
    labelled: DataFrame, label_column: str, max_rows: int = 8000
) -> DomainModel:
    """Train a classifier to predict ``label_column`` from ``text`` on a hash-based sample of up to ``max_rows`` rows.

    Rows with a null label or text are ignored. If no rows remain, the model has a single domain, ``unknown``.
    """
    candidates = labelled.select(
        col(label_column).cast("string").alias("domain"), col("text").cast("string")
    ).dropna()
    candidates = candidates.withColumn("draw", xxhash64("text", "domain"))
    hash_threshold = (
        candidates.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .agg(F.max("draw"))
        .first()[0]
    )
    if hash_threshold is None:
        return DomainModel(
            [UNKNOWN_DOMAIN],
            {"words": np.zeros((_WORD_BUCKETS, 1)), "bias": np.zeros(1)},
        )
    sample = (
        candidates.filter(col("draw") <= hash_threshold)
        .select(
            "draw",
            "domain",
            make_text_udf(_pack_word_frequencies, "binary")("text").alias("features"),
        )
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    features = from_binary_array(sample["features"], np.float32)[1].reshape(
        -1, _WORD_BUCKETS
    )
    domains, labels = np.unique(sample["domain"].to_numpy(), return_inverse=True)

    def compute_gradients(weights: Parameters) -> Parameters:
        errors = softmax(features @ weights["words"] + weights["bias"])
        errors[np.arange(len(labels)), labels] -= 1
        return {
            "words": (errors.T @ features).T + _REGULARIZATION * weights["words"],
            "bias": errors.sum(axis=0),
        }

    initial_weights = {
        "words": np.zeros((_WORD_BUCKETS, len(domains)), np.float32),
        "bias": np.zeros(len(domains), np.float32),
    }
    return DomainModel(
        domains.tolist(), adam(initial_weights, compute_gradients, steps=200, rate=0.3)
    )


def fit_mixture(
    documents: DataFrame, model: DomainModel, settings: MixSettings = MixSettings()
) -> Mixture:
    """Fit a sampling rate for every row, including duplicates and null ids. Duplicates get the same copy count.

    Null and empty texts have no tokens, so they get a rate but do not contribute to any total. If the targets
    are infeasible given the posteriors, a best-effort fit is returned and a warning is logged. Long texts are
    not truncated, an empty table produces no rates, and other columns are ignored.

    The squared error is weighted by the inverse of the posteriors' Gram matrix. This preconditioning preserves
    exact solutions and makes 1 the right step size, regardless of how much the domains overlap.
    """
    scored = documents.select(
        "doc_id",
        _row_hash().alias("row_hash"),
        model.membership("text").alias("member"),
    )
    memberships = materialize(
        scored.select("doc_id", "row_hash", "member.*"), "memberships"
    )
    gram = _compute_gram_matrix(memberships, len(model.domains))
    current_tokens = gram.sum(axis=1)
    if not current_tokens.sum():
        return Mixture(
            model, memberships, 1.0, [], current_tokens, current_tokens, settings.seed
        )

    token_budget = current_tokens.sum() if settings.tokens is None else settings.tokens
    targets = token_budget * _compute_target_shares(
        model.domains, current_tokens, settings
    )
    initial_rate = float(token_budget / current_tokens.sum())
    preconditioner = np.linalg.inv(
        gram + _RIDGE * current_tokens.sum() * np.eye(len(gram))
    )
    mixture = Mixture(
        model,
        memberships,
        initial_rate,
        [],
        targets,
        initial_rate * current_tokens,
        settings.seed,
    )
    while np.abs(targets - mixture.expected).max() > settings.tolerance * token_budget:
        if len(mixture.steps) == settings.max_steps:
            log.warning(
                "The mix expects %s tokens of %s instead of %s",
                mixture.expected,
                model.domains,
                targets,
            )
            break
        mixture = replace(
            mixture,
            steps=[
                *mixture.steps,
                (preconditioner @ (targets - mixture.expected)).tolist(),
            ],
        )
        mixture = replace(mixture, expected=_compute_expected_tokens(mixture))
    return mixture


def _compute_target_shares(
    domains: list[str], current_tokens: np.ndarray, settings: MixSettings
) -> np.ndarray:
    if settings.weights is None:
        weights = current_tokens**settings.smoothing
    elif set(settings.weights) <= set(domains) and sum(
        settings.weights.values()
    ) > 0 <= min(settings.weights.values()):
        weights = np.array([settings.weights.get(domain, 0.0) for domain in domains])
    else:
        raise JobError(
            f"Weights must be for the domains {domains}, none negative and not all zero: {settings.weights}"
        )
    return weights / weights.sum()


def _compute_gram_matrix(memberships: DataFrame, n_domains: int) -> np.ndarray:
    exploded = memberships.select(
        "n_tokens", "posterior", posexplode("posterior").alias("domain", "share")
    )
    gram = np.zeros((n_domains, n_domains))
    for domain, *row in (
        exploded.groupBy("domain")
        .agg(*_sum_tokens_by_domain(col("n_tokens") * col("share"), n_domains))
        .collect()
    ):
        gram[domain] = row
    return gram


def _compute_expected_tokens(mixture: Mixture) -> np.ndarray:
    expected_tokens = col("n_tokens") * mixture.rate(col("posterior"))
    weighted_memberships = mixture.memberships.select(
        "posterior", expected_tokens.alias("tokens")
    )
    return np.array(
        weighted_memberships.agg(
            *_sum_tokens_by_domain(col("tokens"), len(mixture.targets))
        ).first()
    )


def _sum_tokens_by_domain(n_tokens: Column, n_domains: int) -> list[Column]:
    return [F.sum(n_tokens * col("posterior")[domain]) for domain in range(n_domains)]


def _row_hash() -> Column:
    return xxhash64("doc_id", "text")


def _compute_word_frequencies(words: Words) -> np.ndarray:
    flat_indices = offsets_to_segment_ids(words.bounds) * _WORD_BUCKETS + (
        words.hashes().view(np.int64) & (_WORD_BUCKETS - 1)
    )
    counts = np.bincount(
        flat_indices, minlength=len(words.counts) * _WORD_BUCKETS
    ).reshape(-1, _WORD_BUCKETS)
    return np.sqrt(counts / np.maximum(words.counts, 1)[:, None])


def _pack_word_frequencies(texts: list[bytes]) -> pa.Array:
    return to_binary_array(
        np.arange(len(texts) + 1) * _WORD_BUCKETS,
        _compute_word_frequencies(Words.of(texts)).astype(np.float32).ravel(),
    )
