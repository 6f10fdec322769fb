"""Incrementally update health scores from the three monthly feeds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from seatwise.operators.health import DIMENSIONS
from seatwise.plans.account_state import HealthStore
from seatwise.plans.stages import load_companies
from seatwise.settings import DEFAULTS, HealthRules, Settings
from seatwise.sources.folders import Location, resolve_output_folder
from seatwise.sources.schemas import FEEDS
from seatwise.streaming.job import Pacing, StreamJob, stream_deliveries


class HealthScoreUpdater(StreamJob):
    """Rescores the accounts in each micro-batch against the current snapshot of the account table."""

    def __init__(
        self,
        folder: Location,
        companies_loader: Callable[[], DataFrame],
        rules: HealthRules,
    ) -> None:
        super().__init__(folder)
        self._companies = companies_loader
        self._store = HealthStore(folder / "scores", rules)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self._store.rescore(batch, self._companies())

    def has_result(self) -> bool:
        return self._store.table.version > 0

    def result(self) -> DataFrame:
        columns = [
            "company_id",
            "latest_month",
            *DIMENSIONS.values(),
            "health_score",
            "health_segment",
        ]
        return self._store.health().select(columns)


def stream_health_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pacing: Pacing = Pacing(),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain a health score for every account with monthly data as new rows arrive."""
    folder = resolve_output_folder(spark, input_dir, output_dir) / "live_scores"
    job = HealthScoreUpdater(
        folder, lambda: load_companies(spark, input_dir), settings.health
    )
    return job.run(stream_deliveries(spark, input_dir, FEEDS, pacing), pacing)
