"""Per-account state tables that batch and streaming jobs update incrementally from new deliveries."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from seatwise.functions.logic import any_of
from seatwise.operators.deliveries import (
    delivered,
    get_available_feeds,
    latest_versions,
)
from seatwise.operators.features import recent_months, summarize_activity, with_features
from seatwise.operators.health import (
    AT_RISK,
    ZERO_FILLED_COLUMNS,
    to_health_schema,
    with_health,
)
from seatwise.operators.relational import union_by_name
from seatwise.session import broadcast_if_small, checkpointed
from seatwise.settings import HealthRules
from seatwise.sources.folders import Location, pin_rules
from seatwise.sources.keyed_table import KeyedTable
from seatwise.sources.schemas import COMPANIES

RETAINED_MONTHS_COLUMN = "kept_months"


class AccountStateTable(KeyedTable):
    """A table that stores each id's results together with the account-months they were computed from.

    A single lookup by id returns all the state needed to merge new deliveries, and merging is idempotent.
    Each row holds one entry per month, even if that month was delivered multiple times.
    """

    def __init__(self, folder: Location) -> None:
        super().__init__(folder, ["company_id"], sort_by=["company_id"])

    def months_with(self, deliveries: DataFrame) -> DataFrame:
        """Return ``deliveries`` merged with the stored account-months for the same ids."""
        months = latest_versions(deliveries)
        if not self.version:
            return months
        months = checkpointed(months)
        stored = self.lookup(months.select("company_id").distinct()).select(
            "company_id", inline(RETAINED_MONTHS_COLUMN)
        )
        return latest_versions(union_by_name([months, stored]))


def pack_months(months: DataFrame) -> Column:
    """Return an aggregate that collects an id's account-months into a sorted array for ``AccountStateTable``."""
    has_feed_data = any_of(map(delivered, get_available_feeds(months)))
    retained_months = collect_list(
        when(has_feed_data, struct(*months.drop("company_id").columns))
    )
    return sort_array(retained_months).alias(RETAINED_MONTHS_COLUMN)


class HealthStore:
    """A persisted health table that is rescored incrementally per account.

    Only each feed's latest months are retained, since an older month can never re-enter the scoring window.
    State is also retained for ids with no matching account, in case the account is added later.
    """

    def __init__(self, folder: Location, rules: HealthRules) -> None:
        pin_rules(folder, rules)
        self.table = AccountStateTable(folder)
        self._rules = rules

    def rescore(
        self, deliveries: DataFrame, companies: DataFrame, **notes: Any
    ) -> None:
        """Upsert scores for the ids in ``deliveries``. A row with only an id triggers a rescore without adding data."""
        months = self.table.months_with(deliveries)
        if self.table.version:
            # Filter to the affected ids so that a small batch does not shuffle all accounts.
            months = checkpointed(months)
            affected_ids = broadcast_if_small(months.select("company_id").distinct())
            companies = companies.join(affected_ids, "company_id", "left_semi")
        self.table.upsert(self._scored(months, companies), **notes)

    def rebuild(
        self, deliveries: DataFrame, companies: DataFrame, **notes: Any
    ) -> None:
        """Rescore every id from ``deliveries`` alone, and upsert the rows that changed."""
        stored = self.table.read()
        months = latest_versions(
            union_by_name(
                [
                    deliveries,
                    companies.select("company_id"),
                    stored.select("company_id"),
                ]
            )
        )
        self.table.upsert(self._scored(months, companies).subtract(stored), **notes)

    def health(self, back: int = 0) -> DataFrame:
        """Return the health table with each account's ``latest_month``, as of ``back`` versions ago (0 is current)."""
        return (
            self.table.read(back)
            .filter("is_account")
            .drop("is_account", RETAINED_MONTHS_COLUMN)
        )

    def outdated_accounts(self, companies: DataFrame) -> DataFrame:
        """Return the ids that were inserted, updated or deleted in ``companies`` since the last scoring."""
        attributes = struct(*COMPANIES.columns[1:])
        stored = self.health().select("company_id", attributes.alias("stored"))
        current = companies.fillna(0, ZERO_FILLED_COLUMNS).select(
            "company_id", attributes.alias("current")
        )
        joined = stored.join(current, "company_id", "full")
        return joined.filter(~col("stored").eqNullSafe(col("current"))).select(
            "company_id"
        )

    def last_change(self) -> DataFrame:
        """Return every account's score and segment before and after the latest rescoring."""
        health_struct = struct("health_score", "health_segment")
        before = self.health(back=1).select("company_id", health_struct.alias("before"))
        after = self.table.last_written().select(
            "company_id", "is_account", health_struct.alias("after")
        )
        is_rescored = col("after").isNotNull()
        previous = col("before")
        current = coalesce("after", "before")
        newly_at_risk = (
            current.health_segment == AT_RISK
        ) & ~previous.health_segment.eqNullSafe(AT_RISK)
        return (
            before.join(after, "company_id", "full")
            .filter(~is_rescored | col("is_account"))
            .select(
                "company_id",
                previous.health_score.alias("previous_score"),
                previous.health_segment.alias("previous_segment"),
                current.health_score.alias("health_score"),
                current.health_segment.alias("health_segment"),
                is_rescored.alias("rescored"),
                newly_at_risk.alias("newly_at_risk"),
            )
        )

    def _scored(self, months: DataFrame, companies: DataFrame) -> DataFrame:
        recent = recent_months(months, self._rules.recent_months)
        summary = summarize_activity(
            recent, pack_months(months), F.max("month").alias("latest_month")
        )
        accounts = summary.join(
            companies.withColumn("is_account", lit(True)), "company_id", "left"
        )
        return to_health_schema(
            with_health(with_features(accounts), self._rules),
            "latest_month",
            "is_account",
            RETAINED_MONTHS_COLUMN,
        )
