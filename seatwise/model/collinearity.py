"""Multicollinearity diagnostics. Collinear features make the model's coefficients misleading.

The correlation matrix is computed in a single pass over the accounts. All least-squares regressions of one
feature on the others are derived from that small matrix, so the data is not scanned again.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    covar_pop,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from seatwise.operators.relational import alias_columns
from seatwise.session import create_literal_df

Correlations = Mapping[tuple[str, str], float | None]

_PERFECT_FIT_R_SQUARED = 0.999999999
_TIE_TOLERANCE = 1e-9


def compute_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations, including the diagonal. Constant features yield null."""
    stddevs = {name: _population_stddev(name) for name in features}
    entries = [
        struct(
            *alias_columns(
                {
                    "feature_a": lit(a),
                    "feature_b": lit(b),
                    "correlation": try_divide(covar_pop(a, b), stddevs[a] * stddevs[b]),
                }
            )
        )
        for a, b in combinations_with_replacement(sorted(features), 2)
    ]
    matrix = df.agg(array(*entries).alias("entries"), F.count("*").alias("n_accounts"))
    return matrix.select(inline("entries"), "n_accounts")


def compute_vif(df: DataFrame, feature_sets: Mapping[str, Sequence[str]]) -> DataFrame:
    """Compute each feature's ``r_squared`` and variance inflation factor (VIF) against the rest of its set."""
    matrix = _collect_correlation_matrix(
        df, sorted({name for features in feature_sets.values() for name in features})
    )
    results = []
    for set_name, features in feature_sets.items():
        r_squared = _r_squared(matrix, _non_constant_features(matrix, features))
        for name in features:
            vif = (
                _finite_or_none(_vif_from_r_squared(r_squared[name]))
                if name in r_squared
                else None
            )
            results.append((set_name, name, r_squared.get(name), vif))
    return create_literal_df(
        df.sparkSession,
        results,
        "feature_set string, feature string, r_squared double, vif double",
    )


def prune(df: DataFrame, features: Sequence[str], max_vif: float) -> DataFrame:
    """Drop constant features at step 0, then repeatedly drop the highest-VIF feature until none exceeds ``max_vif``."""
    matrix = _collect_correlation_matrix(df, features)
    remaining = _non_constant_features(matrix, features)
    results = [(name, False, 0, None) for name in features if name not in remaining]
    for step in count(1):
        vifs = {
            name: _vif_from_r_squared(r_squared)
            for name, r_squared in _r_squared(matrix, remaining).items()
        }
        highest_vif = max(vifs.values(), default=-math.inf)
        if highest_vif <= max_vif:
            break
        dropped = max(
            name
            for name, vif in vifs.items()
            if math.isclose(vif, highest_vif, rel_tol=_TIE_TOLERANCE)
        )
        remaining.remove(dropped)
        results.append((dropped, False, step, _finite_or_none(vifs[dropped])))
    results += [(name, True, None, vif) for name, vif in vifs.items()]
    return create_literal_df(
        df.sparkSession,
        results,
        "feature string, kept boolean, dropped_in_round int, vif double",
    )


def _population_stddev(feature: str) -> Column:
    """Return the population standard deviation, forced to 0 for a constant feature to avoid floating-point error."""
    return when(F.min(feature) < F.max(feature), stddev_pop(feature)).otherwise(0.0)


def _collect_correlation_matrix(df: DataFrame, features: Sequence[str]) -> Correlations:
    upper = {
        (row.feature_a, row.feature_b): row.correlation
        for row in compute_correlations(df, features).collect()
    }
    return upper | {(b, a): value for (a, b), value in upper.items()}


def _non_constant_features(matrix: Correlations, features: Sequence[str]) -> list[str]:
    return [name for name in features if matrix[name, name] is not None]


def _r_squared(matrix: Correlations, features: Sequence[str]) -> dict[str, float]:
    """Return the R-squared of a least-squares regression of each feature on the others."""
    r_squared = {}
    for name in features:
        predictors = [other for other in features if other != name]
        corr_xx = np.array(
            [[matrix[a, b] for b in predictors] for a in predictors]
        ).reshape(len(predictors), len(predictors))
        corr_xy = np.array([matrix[name, other] for other in predictors])
        coefficients = np.linalg.lstsq(corr_xx, corr_xy, rcond=1e-12)[0]
        r_squared[name] = float(np.clip(coefficients @ corr_xy, 0, 1))
    return r_squared


def _vif_from_r_squared(r_squared: float) -> float:
    return math.inf if r_squared > _PERFECT_FIT_R_SQUARED else 1 / (1 - r_squared)


def _finite_or_none(value: float) -> float | None:
    return value if math.isfinite(value) else None
