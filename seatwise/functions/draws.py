"""Deterministic pseudo-random draws that depend only on a seed and a row's key.

Unlike ``rand()``, they are stable across row orders, cluster sizes and task retries. They use MD5 so that
any warehouse can reproduce them. ``salt`` keeps draws with the same seed independent of each other.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, conv, lit, md5, substring, when

_UNIFORM_HEX_DIGITS = 13


def random_sort_key(key: Column, salt: str, seed: int) -> Column:
    """Return a pseudo-random sort key that starts with a hex digest and is unique if ``key`` is unique."""
    return concat(md5(concat(lit(f"{salt}:{seed}:"), key)), key)


def uniform(key: Column, salt: str, seed: int) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    hex_digits = substring(random_sort_key(key, salt, seed), 1, _UNIFORM_HEX_DIGITS)
    return conv(hex_digits, 16, 10).cast("long") / float(16**_UNIFORM_HEX_DIGITS)


def weighted_choice(draw: Column, probabilities: Mapping[str, Column]) -> Column:
    """Sample a name by comparing a uniform ``draw`` with the cumulative probabilities."""
    *names, fallback = probabilities
    thresholds = accumulate(probabilities[name] for name in names)
    return coalesce(
        *[when(draw < threshold, name) for name, threshold in zip(names, thresholds)],
        lit(fallback),
    )
