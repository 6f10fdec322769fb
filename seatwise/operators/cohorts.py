"""Prior cohort probabilities and cohort assignment, based only on company size and plan tier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from seatwise.functions.draws import weighted_choice, uniform

COHORTS = ("healthy", "declining", "problematic")

# Prior probabilities by company size, in COHORTS order. Any other size defaults to SMB.
PRIORS_BY_SIZE = {
    "Enterprise": (0.72, 0.20, 0.08),
    "Mid": (0.58, 0.27, 0.15),
    "SMB": (0.42, 0.30, 0.28),
}

# Probability mass that a plan tier shifts between two cohorts: tier -> (source, target, floor for the source).
TIER_SHIFT = 0.10
SHIFTS_BY_TIER = {
    "Enterprise": ("problematic", "healthy", 0.02),
    "Basic": ("healthy", "problematic", 0.05),
}


def with_priors(companies: DataFrame) -> DataFrame:
    """Add ``p_healthy``, ``p_declining`` and ``p_problematic``, normalized to sum to 1."""
    weights = {
        cohort: _apply_tier_shift(cohort, _prior_by_size(index))
        for index, cohort in enumerate(COHORTS)
    }
    total_weight = sum(weights.values())
    return companies.withColumns(
        {f"p_{cohort}": weight / total_weight for cohort, weight in weights.items()}
    )


def with_cohort(priors: DataFrame, seed: int) -> DataFrame:
    """Sample each account's ``cohort`` from its priors, independently of other accounts."""
    draw = uniform(col("company_id"), "cohort", seed)
    return priors.withColumn(
        "cohort",
        weighted_choice(draw, {cohort: col(f"p_{cohort}") for cohort in COHORTS}),
    )


def _prior_by_size(cohort_index: int) -> Column:
    by_size = [
        when(col("company_size") == size, priors[cohort_index])
        for size, priors in PRIORS_BY_SIZE.items()
    ]
    return coalesce(*by_size, lit(PRIORS_BY_SIZE["SMB"][cohort_index]))


def _apply_tier_shift(cohort: str, prior: Column) -> Column:
    by_tier = []
    for tier, (source, target, floor) in SHIFTS_BY_TIER.items():
        shifted_priors = {
            source: greatest(prior - TIER_SHIFT, lit(floor)),
            target: prior + TIER_SHIFT,
        }
        if cohort in shifted_priors:
            by_tier.append(when(col("plan_tier") == tier, shifted_priors[cohort]))
    return coalesce(*by_tier, prior)
