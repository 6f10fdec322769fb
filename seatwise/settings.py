"""Configurable business rules and their defaults."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from datetime import date
from pathlib import Path
from typing import Any, TypeVar

Rules = TypeVar("Rules")


@dataclass(frozen=True)
class Calendar:
    """The reporting period. ``last_month`` is the as-of month of the account table."""

    first_month: date = date(2023, 2, 1)
    last_month: date = date(2025, 1, 1)

    def __post_init__(self) -> None:
        if (
            self.first_month.day != 1
            or self.last_month.day != 1
            or self.first_month > self.last_month
        ):
            raise ValueError("The calendar runs forwards between first days of months")

    def month(self, offset: int) -> date:
        """Return the first day of the month ``offset`` months after ``last_month`` (before it if negative)."""
        years, month_index = divmod(self.last_month.month - 1 + offset, 12)
        return date(self.last_month.year + years, month_index + 1, 1)


@dataclass(frozen=True)
class HealthWeights:
    """The weight of each dimension in the health score."""

    product: float = 0.40
    support: float = 0.25
    billing: float = 0.20
    trend: float = 0.15


@dataclass(frozen=True)
class HealthRules:
    """Parameters for scoring recent activity from 0 to 100 and mapping the score to a segment."""

    recent_months: int = 3
    weights: HealthWeights = HealthWeights()

    # Product: seat utilization and feature adoption (features used out of all product features).
    utilization_weight: float = 0.65
    adoption_weight: float = 0.35
    product_features: int = 12

    # Support: ticket resolution time and SLA compliance.
    resolution_weight: float = 0.5
    service_level_weight: float = 0.5
    best_resolution_hours: float = 4
    worst_resolution_hours: float = 72

    # Billing: payment delay, and the score out of 100 assigned after any failed payment.
    delay_weight: float = 0.6
    failure_weight: float = 0.4
    worst_delay_days: float = 30
    points_after_failure: float = 40

    # Trend: the decrease in active users that scores 0. An equal increase scores 100.
    trend_swing: float = 0.5

    # Minimum scores for the Stable and Healthy segments.
    stable_from: float = 40
    healthy_from: float = 70

    def __post_init__(self) -> None:
        if self.recent_months < 1:
            raise ValueError("recent_months must be at least 1")
        if self.stable_from > self.healthy_from:
            raise ValueError("stable_from must not exceed healthy_from")


@dataclass(frozen=True)
class ModelRules:
    """Churn model training and evaluation settings. A smaller ``c_value`` means stronger regularization."""

    features: tuple[str, ...] = (
        "seat_utilization",
        "avg_resolution_hours",
        "avg_payment_delay",
    )
    c_value: float = 0.5
    max_iterations: int = 1000
    test_share: float = 0.25
    seed: int = 42
    scale_on_training_rows: bool = False
    churn_above: float = 0.5
    target_auc: float = 0.75

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1:
            raise ValueError("test_share must lie strictly between 0 and 1")
        if self.c_value <= 0:
            raise ValueError("c_value must be positive")


@dataclass(frozen=True)
class ExpansionWeights:
    """The weight of each component in the expansion score."""

    util: float = 0.30
    health: float = 0.25
    trend: float = 0.20
    billing: float = 0.10
    lowrisk: float = 0.15


@dataclass(frozen=True)
class ExpansionRules:
    """Scoring parameters and thresholds for upsell readiness and the action quadrants."""

    weights: ExpansionWeights = ExpansionWeights()
    utilization_from: float = 0.5
    trend_swing: float = 0.2
    worst_delay_days: float = 30
    billing_after_failure: float = 0.3
    ready_from: float = 65
    high_health_from: float = 65
    high_risk_from: float = 0.4


@dataclass(frozen=True)
class LifecycleRules:
    """Customer friction thresholds and weights, and the minimum tenure before an account can churn."""

    slow_support_hours: float = 48
    late_payment_days: int = 15
    disengagement_pressure: float = 0.05
    friction_pressure: float = 0.02
    minimum_tenure_months: int = 2


@dataclass(frozen=True)
class ListLimits:
    """The maximum number of accounts in each ranked list."""

    riskiest_accounts: int = 100
    upsell_targets: int = 50
    contacts_per_quadrant: int = 25


@dataclass(frozen=True)
class Settings:
    """Top-level configuration passed to jobs."""

    calendar: Calendar = Calendar()
    health: HealthRules = HealthRules()
    model: ModelRules = ModelRules()
    expansion: ExpansionRules = ExpansionRules()
    lifecycle: LifecycleRules = LifecycleRules()
    lists: ListLimits = ListLimits()

    @classmethod
    def from_toml(cls, path: str) -> Settings:
        """Load settings from a TOML file that overrides the defaults, with one section per rule group."""
        return _apply_overrides(
            cls(), tomllib.loads(Path(path).read_text(encoding="utf-8"))
        )


DEFAULTS = Settings()


def _apply_overrides(rules: Rules, overrides: Mapping[str, Any]) -> Rules:
    unknown_keys = sorted(set(overrides) - {field.name for field in fields(rules)})
    if unknown_keys:
        raise ValueError(
            f"{type(rules).__name__} has no setting {', '.join(unknown_keys)}"
        )
    changes = {}
    for name, value in overrides.items():
        default = getattr(rules, name)
        if is_dataclass(default):
            changes[name] = _apply_overrides(default, value)
        else:
            changes[name] = tuple(value) if isinstance(value, list) else value
    return replace(rules, **changes)
