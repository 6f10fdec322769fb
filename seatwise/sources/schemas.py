"""Schema definitions for the jobs' input and intermediate tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE, TIMESTAMP = DateType(), TimestampNTZType()

ACCOUNT_MONTH_KEY = ["company_id", "month"]


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, ordered column types and non-nullable columns."""

    name: str
    types: dict[str, DataType]
    required: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.types.items()]
        )

    @property
    def csv_schema(self) -> StructType:
        """The schema of a CSV extract, which has one version of each row and no load timestamp."""
        return StructType([field for field in self.schema if field.name != "loaded_at"])


class Feed(Table):
    """A monthly table. Each row is one delivered version of an account's measures for a month."""

    @property
    def topic(self) -> str:
        return self.name.removesuffix("_monthly")

    @property
    def measures(self) -> list[str]:
        return [name for name in self.types if name not in self.required]

    @property
    def version(self) -> str:
        """The alias for ``loaded_at`` when several feeds are combined in one row."""
        return f"{self.topic}_loaded_at"


def _define_feed(name: str, **measures: DataType) -> Feed:
    types = {"company_id": TEXT, "month": DATE, **measures, "loaded_at": TIMESTAMP}
    return Feed(name, types, required=("company_id", "month", "loaded_at"))


COMPANIES = Table(
    "companies",
    {
        "company_id": TEXT,
        "company_name": TEXT,
        "industry": TEXT,
        "company_size": TEXT,
        "region": TEXT,
        "plan_tier": TEXT,
        "seats_licensed": BIGINT,
        "mrr": BIGINT,
        "signup_date": DATE,
        "is_churned": INT,
        "churn_month": DATE,
    },
    required=("company_id", "is_churned"),
)
USAGE = _define_feed(
    "usage_monthly",
    active_users=BIGINT,
    logins=BIGINT,
    features_used=BIGINT,
    key_action_count=BIGINT,
)
SUPPORT = _define_feed(
    "support_monthly",
    tickets_raised=BIGINT,
    avg_resolution_hours=DOUBLE,
    tickets_breached_sla=BIGINT,
)
BILLING = _define_feed(
    "billing_monthly",
    invoice_amount=BIGINT,
    payment_delay_days=BIGINT,
    payment_failed=INT,
)
PLAN_HISTORY = _define_feed(
    "plan_history", plan_tier=TEXT, seats_licensed=BIGINT, mrr=BIGINT
)

# The feeds used to compute the health score.
FEEDS = (USAGE, SUPPORT, BILLING)
SOURCE_TABLES = (COMPANIES, *FEEDS)

COMPANY_UPDATES = Table(
    "company_updates",
    {"update_id": BIGINT, **COMPANIES.types, "changed_at": TIMESTAMP},
    required=("update_id", "company_id", "is_churned", "changed_at"),
)
CANCELLATIONS = Table(
    "cancellations",
    {
        "notice_id": BIGINT,
        "company_id": TEXT,
        "month": DATE,
        "reason": TEXT,
        "received_at": TIMESTAMP,
    },
    required=("notice_id", "received_at"),
)
PLAN_PRICES = Table(
    "plan_prices",
    {"plan_tier": TEXT, "price_per_seat": BIGINT},
    required=("plan_tier", "price_per_seat"),
)
CSV_LINES = Table(
    "csv_lines",
    {"file_name": TEXT, "line_no": BIGINT, "feed": TEXT, "line": TEXT},
    required=("file_name", "line_no", "feed", "line"),
)

CHURN_LABEL = ["is_churned", "churn_month"]
FEATURES = {
    "seat_utilization": DOUBLE,
    "avg_features_used": DOUBLE,
    "avg_resolution_hours": DOUBLE,
    "sla_breach_rate": DOUBLE,
    "avg_payment_delay": DOUBLE,
    "payment_failures": BIGINT,
    "usage_trend_pct": DOUBLE,
}
FEATURES_HEALTH = Table(
    "features_health",
    {
        **{
            name: data_type
            for name, data_type in COMPANIES.types.items()
            if name not in CHURN_LABEL
        },
        **FEATURES,
        "product_health": DOUBLE,
        "support_health": DOUBLE,
        "billing_health": DOUBLE,
        "trend_health": DOUBLE,
        "health_score": DOUBLE,
        "health_segment": TEXT,
        "is_churned": INT,
        "churn_month": DATE,
    },
)
FEATURES_FINAL = Table(
    "features_final",
    {
        **FEATURES_HEALTH.types,
        "churn_probability": DOUBLE,
        "expansion_score": DOUBLE,
        "expansion_flag": TEXT,
        "action_quadrant": TEXT,
    },
)
HEALTH_HISTORY = Table(
    "health_history",
    {"company_id": TEXT, "month": DATE, "health_score": DOUBLE, "health_segment": TEXT},
)
DETAILED_HISTORY = Table(
    HEALTH_HISTORY.name,
    {
        **HEALTH_HISTORY.types,
        **{
            name: DOUBLE for name in FEATURES_HEALTH.columns if name.endswith("_health")
        },
    },
)
HISTORY_ACCOUNTS = Table(
    "history_accounts",
    {
        name: COMPANIES.types[name]
        for name in ("company_id", "mrr", "signup_date", *CHURN_LABEL)
    },
)
FEATURE_IMPORTANCE = Table(
    "churn_feature_importance",
    {
        "feature": TEXT,
        "coefficient": DOUBLE,
        "abs_importance": DOUBLE,
        "direction": TEXT,
    },
)
CHURN_MODEL = Table(
    "churn_model",
    {
        "term": TEXT,
        "coefficient": DOUBLE,
        "feature_mean": DOUBLE,
        "feature_std": DOUBLE,
    },
)
ACCEPTANCE_CHECKS = Table(
    "acceptance_checks",
    {
        "check_name": TEXT,
        "n_accounts": BIGINT,
        "observed": DOUBLE,
        "passed": BooleanType(),
    },
)
