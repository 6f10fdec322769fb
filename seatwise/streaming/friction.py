"""Detect account-months with both slow support and a late payment."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from seatwise.operators.friction import count_incident_pairs, filter_incidents
from seatwise.session import checkpointed
from seatwise.settings import DEFAULTS, Settings
from seatwise.sources.folders import Location, resolve_output_folder, pin_rules
from seatwise.sources.keyed_table import KeyedTable
from seatwise.sources.schemas import ACCOUNT_MONTH_KEY, BILLING, SUPPORT
from seatwise.streaming.job import Pacing, StreamJob, stream_deliveries


class MonthlyFrictionAggregator(StreamJob):
    """Stores deduplicated incidents and recomputes pair counts for the account-months in each micro-batch."""

    def __init__(self, folder: Location, max_gap: timedelta) -> None:
        super().__init__(folder)
        self._max_gap = max_gap
        keys = [*ACCOUNT_MONTH_KEY, "is_support", "loaded_at"]
        self._incidents = KeyedTable(folder / "incidents", keys, sort_by=["company_id"])
        self._matches = KeyedTable(folder / "matches", ACCOUNT_MONTH_KEY)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self._incidents.upsert(batch.distinct())
        incidents_df = self._incidents.last_written()
        if self._incidents.version > 1:
            incidents_df = checkpointed(
                self._incidents.lookup(
                    incidents_df.select(ACCOUNT_MONTH_KEY).distinct()
                )
            )
        self._matches.upsert(count_incident_pairs(incidents_df, self._max_gap))

    def has_result(self) -> bool:
        return self._matches.version > 0

    def result(self) -> DataFrame:
        return self._matches.read()


def stream_friction_months(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_gap_hours: int = 168,
    pacing: Pacing = Pacing(),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Flag account-months where slow support and a late payment were reported within ``max_gap_hours``."""
    folder = resolve_output_folder(spark, input_dir, output_dir) / "friction_months"
    rules = settings.lifecycle
    pin_rules(
        folder,
        {
            "hours": rules.slow_support_hours,
            "days": rules.late_payment_days,
            "gap": max_gap_hours,
        },
    )
    incidents_df = filter_incidents(
        stream_deliveries(spark, input_dir, [SUPPORT, BILLING], pacing), rules
    )
    return MonthlyFrictionAggregator(folder, timedelta(hours=max_gap_hours)).run(
        incidents_df, pacing
    )
