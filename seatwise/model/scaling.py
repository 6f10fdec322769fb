"""Feature standardisation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, when

from seatwise.functions.aggregates import weighted_mean


@dataclass(frozen=True)
class Scaling:
    """Per-feature mean and population standard deviation. MLlib's scaler uses the sample standard deviation."""

    means: Mapping[str, float]
    deviations: Mapping[str, float]

    @classmethod
    def measure(
        cls, df: DataFrame, features: Sequence[str], weight: Column | None = None
    ) -> Scaling:
        """Compute scaling statistics, counting each row as ``weight`` accounts (1 by default).

        Uses the two-pass variance algorithm, which stays numerically stable for large means.
        """
        row_weight = lit(1) if weight is None else weight

        def mean(name: str) -> Column:
            # Use a constant feature's value directly. Rounding error from summing could produce a non-zero variance.
            return when(F.min(name) == F.max(name), F.min(name)).otherwise(
                weighted_mean(col(name), row_weight)
            )

        means = df.agg(*[mean(name).alias(name) for name in features]).first().asDict()
        variances = {
            name: weighted_mean((col(name) - means[name]) ** 2, row_weight)
            for name in features
        }
        stddevs = df.agg(
            *[sqrt(variance).alias(name) for name, variance in variances.items()]
        )
        return cls(means, stddevs.first().asDict())

    @property
    def features(self) -> list[str]:
        return list(self.means)

    def of(self, features: Sequence[str]) -> Scaling:
        """Return the scaling for a subset of the features."""
        means, stddevs = (
            {name: stats[name] for name in features}
            for stats in (self.means, self.deviations)
        )
        return Scaling(means, stddevs)

    def standardized(self, feature: str) -> Column:
        """Return the feature's z-score, or 0 for a constant feature."""
        if not self.deviations[feature]:
            return lit(0.0)
        return (col(feature) - self.means[feature]) / self.deviations[feature]
