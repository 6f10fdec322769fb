"""Exact stratified train/test splits and folds without a global sort.

Each account gets a seeded hash (the ``ticket`` column), and each class is split at given ranks in hash order.
Only the hashes at those ranks are looked up. Fold assignment is then a per-row comparison with no join or shuffle.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    row_number,
    substring,
    when,
)

from seatwise.errors import InputError
from seatwise.functions.draws import random_sort_key
from seatwise.session import create_literal_df
from seatwise.settings import ModelRules

TEST_FOLD = 0

# Each histogram pass extends the hash prefix by three hex digits, narrowing the search by a factor of 4,096.
_DIGITS_PER_PASS = 3
MAX_TICKETS_SORTED = 1_000_000

# Row counts by hash prefix, sorted by prefix.
Histogram = dict[str, int]


@dataclass(frozen=True)
class Split:
    """Per-class cutoff hashes: the inclusive upper bounds of the test set and each training fold except the last."""

    seed: int
    last_tickets: Mapping[int, Sequence[str]]

    def fold(self) -> Column:
        """Return ``TEST_FOLD`` for test accounts and the 1-based training fold for all others."""
        split_hash = _split_hash(self.seed)
        fold_by_class = [
            when(
                col("is_churned") == label,
                sum((split_hash > cutoff).cast("int") for cutoff in cutoff_hashes),
            )
            for label, cutoff_hashes in self.last_tickets.items()
        ]
        return coalesce(*fold_by_class, lit(TEST_FOLD))

    def is_test(self) -> Column:
        return self.fold() == TEST_FOLD


def draw_split(accounts: DataFrame, rules: ModelRules, n_folds: int = 1) -> Split:
    """Hold out a test set and split the remaining accounts into folds whose per-class sizes differ by at most one.

    The test set does not depend on ``n_folds``.
    """
    hashes = accounts.select("is_churned", _split_hash(rules.seed).alias("ticket"))
    histograms = _compute_prefix_histograms(hashes, [""])
    sizes = {
        label: sum(histogram.values()) for (label, _), histogram in histograms.items()
    }
    cutoffs = [
        _SplitCutoff(
            label, "", n_test + (sizes[label] - n_test) * fold // n_folds, sizes[label]
        ).narrowed(histograms)
        for label, n_test in allocate_test_counts(sizes, rules.test_share).items()
        for fold in range(n_folds)
    ]
    while any(cutoff.n_candidates > MAX_TICKETS_SORTED for cutoff in cutoffs):
        histograms = _compute_prefix_histograms(
            hashes, [cutoff.prefix for cutoff in cutoffs]
        )
        narrowed_cutoffs = [cutoff.narrowed(histograms) for cutoff in cutoffs]
        if narrowed_cutoffs == cutoffs:
            raise InputError(
                "The accounts cannot be split, because a company_id repeats"
            )
        cutoffs = narrowed_cutoffs

    cutoff_hashes: dict[int, list[str]] = {label: [] for label in sizes}
    for cutoff, cutoff_hash in zip(cutoffs, _find_cutoff_hashes(hashes, cutoffs)):
        cutoff_hashes[cutoff.label].append(cutoff_hash)
    return Split(rules.seed, cutoff_hashes)


def allocate_test_counts(
    class_sizes: Mapping[int, int], test_fraction: float
) -> dict[int, int]:
    """Allocate the test set size, rounded up, across classes by largest remainder. Ties go to the lower label."""
    n = sum(class_sizes.values())
    n_test = math.ceil(n * Fraction(str(test_fraction)))
    test_counts = {label: size * n_test // n for label, size in class_sizes.items()}
    by_remainder = sorted(
        class_sizes, key=lambda label: (-(class_sizes[label] * n_test % n), label)
    )
    for label in by_remainder[: n_test - sum(test_counts.values())]:
        test_counts[label] += 1
    return test_counts


def balanced_class_weights(class_sizes: Mapping[int, int]) -> dict[int, float]:
    """Return row weights that give each of the two classes half the total weight. Empty classes are omitted."""
    return {
        label: sum(class_sizes.values()) / (2 * size)
        for label, size in class_sizes.items()
        if size
    }


def summarize_class_balance(accounts: DataFrame, rules: ModelRules) -> DataFrame:
    """Return the total, test and training account counts and the training row weight for each class."""
    sizes = dict(accounts.groupBy("is_churned").count().collect())
    test_counts = allocate_test_counts(sizes, rules.test_share)
    train_counts = {label: size - test_counts[label] for label, size in sizes.items()}
    weights = balanced_class_weights(train_counts)
    rows = [
        (
            label,
            sizes[label],
            test_counts[label],
            train_counts[label],
            weights.get(label),
        )
        for label in sorted(sizes)
    ]
    schema = "is_churned int, n_accounts bigint, n_test bigint, n_train bigint, weight double"
    return create_literal_df(accounts.sparkSession, rows, schema)


def _split_hash(seed: int) -> Column:
    return random_sort_key(col("company_id"), "split", seed)


class _SplitCutoff(NamedTuple):
    """Identifies the hash at ``rank`` among the ``n_candidates`` hashes of a class that start with ``prefix``."""

    label: int
    prefix: str
    rank: int
    n_candidates: int

    def narrowed(self, histograms: Mapping[tuple[int, str], Histogram]) -> _SplitCutoff:
        """Return the same cutoff with a longer prefix, ranked within that prefix's smaller candidate set."""
        histogram = histograms[self.label, self.prefix]
        cumulative = list(accumulate(histogram.values()))
        index = bisect_left(cumulative, self.rank)
        prefix = list(histogram)[index]
        return _SplitCutoff(
            self.label,
            prefix,
            self.rank - (cumulative[index] - histogram[prefix]),
            histogram[prefix],
        )


def _filter_by_prefixes(hashes: DataFrame, prefixes: Iterable[str]) -> DataFrame:
    """Keep hashes that start with one of the equal-length ``prefixes`` and add a ``prefix`` column."""
    prefixes = sorted(set(prefixes))
    prefix = substring("ticket", 1, max(map(len, prefixes), default=0))
    return hashes.withColumn("prefix", prefix).filter(col("prefix").isin(prefixes))


def _compute_prefix_histograms(
    hashes: DataFrame, prefixes: Iterable[str]
) -> dict[tuple[int, str], Histogram]:
    """Count the hashes for each class and prefix, grouped by their next ``_DIGITS_PER_PASS`` digits."""
    longer_prefix_col = substring("ticket", 1, length("prefix") + _DIGITS_PER_PASS)
    counts = (
        _filter_by_prefixes(hashes, prefixes)
        .groupBy("is_churned", "prefix", longer_prefix_col)
        .count()
    )
    histograms: dict[tuple[int, str], Histogram] = {}
    for label, prefix, longer_prefix, count in sorted(counts.collect()):
        histograms.setdefault((label, prefix), {})[longer_prefix] = count
    return histograms


def _find_cutoff_hashes(
    hashes: DataFrame, cutoffs: Sequence[_SplitCutoff]
) -> list[str]:
    """Look up the hash at each cutoff. Rank 0 maps to the empty string, which sorts before every hash."""
    rank_col = row_number().over(
        Window.partitionBy("is_churned", "prefix").orderBy("ticket")
    )
    ranked = (
        _filter_by_prefixes(hashes, [cutoff.prefix for cutoff in cutoffs])
        .select("is_churned", "prefix", rank_col.alias("rank"), "ticket")
        .filter(col("rank").isin([cutoff.rank for cutoff in cutoffs]))
    )
    hash_lookup = {
        (label, prefix, rank): split_hash
        for label, prefix, rank, split_hash in ranked.collect()
    }
    return [
        hash_lookup.get((cutoff.label, cutoff.prefix, cutoff.rank), "")
        for cutoff in cutoffs
    ]
