"""The fitted churn model, which scores accounts using a native Spark column expression."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, exp, lit, when

from seatwise.functions.numeric import round_even
from seatwise.model.scaling import Scaling
from seatwise.operators.relational import top_rows
from seatwise.session import create_literal_df
from seatwise.sources.schemas import CHURN_MODEL

INTERCEPT = "intercept"


def logistic_probability(
    scaling: Scaling, terms: Mapping[str, float | Column]
) -> Column:
    """Apply the logistic function to the intercept plus the weighted sum of standardized features."""
    # Sum in feature name order so that scores are bit-identical after saving and loading the model.
    products = (
        scaling.standardized(name) * terms[name] for name in sorted(scaling.features)
    )
    return 1 / (1 + exp(-sum(products, lit(terms[INTERCEPT]))))


@dataclass(frozen=True)
class ChurnModel:
    """A logistic regression on standardized features, with the scaling parameters used in training."""

    scaling: Scaling
    coefficients: Mapping[str, float]
    intercept: float

    @property
    def terms(self) -> dict[str, float]:
        return {**self.coefficients, INTERCEPT: self.intercept}

    def contributions(self) -> dict[str, Column]:
        """Return each feature's contribution to an account's log-odds of churn."""
        return {
            name: self.scaling.standardized(name) * weight
            for name, weight in self.coefficients.items()
        }

    def probability(self) -> Column:
        """Return the unrounded churn probability, assuming balanced churned and retained classes."""
        return logistic_probability(self.scaling, self.terms)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as one row per term, with its coefficient and scaling parameters."""
        means = self.scaling.means
        stddevs = self.scaling.deviations
        rows = [
            (term, weight, means.get(term), stddevs.get(term))
            for term, weight in self.terms.items()
        ]
        return create_literal_df(spark, rows, CHURN_MODEL.schema).coalesce(1)

    @classmethod
    def from_table(cls, table: DataFrame) -> ChurnModel:
        """Load a model from a DataFrame produced by ``to_table``."""
        terms = {row.term: row for row in table.collect()}
        intercept = terms.pop(INTERCEPT).coefficient
        scaling = Scaling(
            {term: row.feature_mean for term, row in terms.items()},
            {term: row.feature_std for term, row in terms.items()},
        )
        return cls(
            scaling, {term: row.coefficient for term, row in terms.items()}, intercept
        )

    def importance(self, spark: SparkSession) -> DataFrame:
        """Rank features by absolute coefficient, rounded to three decimals, and label the direction of each effect."""
        rounded = round_even(col("coefficient"), 3)
        features_df = (
            self.to_table(spark)
            .filter(col("term") != INTERCEPT)
            .select(
                col("term").alias("feature"),
                rounded.alias("coefficient"),
                F.abs(rounded).alias("abs_importance"),
                when(rounded > 0, "increases churn")
                .otherwise("decreases churn")
                .alias("direction"),
            )
        )
        return top_rows(
            features_df,
            [desc("abs_importance"), asc("feature")],
            len(self.coefficients),
            "driver_rank",
        )
