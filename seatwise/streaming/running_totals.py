"""Running totals over updatable records, where a correction retracts the previous amounts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from seatwise.functions.aggregates import total
from seatwise.functions.logic import flag
from seatwise.functions.numeric import round_even
from seatwise.operators.accounts import (
    EDIT_ORDER,
    to_baseline_edits,
    churn_rate,
    has_churned,
    is_active,
    latest_edits,
)
from seatwise.operators.deliveries import latest_versions
from seatwise.operators.lifecycle import is_late_payment
from seatwise.operators.relational import union_by_name
from seatwise.plans.stages import load_companies
from seatwise.session import checkpointed
from seatwise.settings import DEFAULTS, Settings
from seatwise.sources.files import write_parquet
from seatwise.sources.folders import Location, resolve_output_folder, pin_rules
from seatwise.sources.inputs import stream_table
from seatwise.sources.keyed_table import KeyedTable
from seatwise.sources.schemas import BILLING, COMPANY_UPDATES
from seatwise.streaming.job import (
    BEFORE_FIRST_BATCH,
    Pacing,
    StreamJob,
    stream_deliveries,
)


class RunningTotals(StreamJob):
    """Maintains the latest record per key, and the sums of ``amounts`` over those records by ``group``.

    ``deduplicate`` selects the latest record per key. Totals are updated by the delta between the records a
    batch writes and those they replace, so replaying a batch is idempotent. Totals are stored under the
    records table's version, so both become visible in the same commit.
    """

    def __init__(
        self,
        folder: Location,
        keys: Sequence[str],
        deduplicate: Callable[[DataFrame], DataFrame],
        group: str,
        amounts: Mapping[str, Column],
    ) -> None:
        super().__init__(folder)
        self._keys = list(keys)
        self._latest = deduplicate
        self._group = group
        self._amounts = amounts
        self._records = KeyedTable(folder / "records", keys, sort_by=["company_id"])

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        latest_df, contributions = self._latest(batch), []
        if self.has_result():
            latest_df = checkpointed(latest_df)
            existing_df = checkpointed(
                self._records.lookup(latest_df.select(self._keys))
            )
            latest_df = self._latest(latest_df.unionByName(existing_df))
            contributions = [self.result(), self._signed(existing_df, -1)]
        with self._records.upserting(latest_df) as staged_df:
            grouped = union_by_name(
                [*contributions, self._signed(staged_df, 1)]
            ).groupBy(self._group)
            totals_df = grouped.agg(
                *[total(name).alias(name) for name in self._amounts]
            )
            write_parquet(totals_df, self._totals_at(self._records.version + 1))

    def has_result(self) -> bool:
        return self._records.version > 0

    def result(self) -> DataFrame:
        return self.folder.spark.read.parquet(
            self._totals_at(self._records.version).path
        )

    def _totals_at(self, version: int) -> Location:
        return self.folder / "totals" / f"version={version}"

    def _signed(self, df: DataFrame, sign: int) -> DataFrame:
        amounts = [
            (amount * sign).alias(name) for name, amount in self._amounts.items()
        ]
        return df.filter(col(self._group).isNotNull()).select(self._group, *amounts)


def stream_billing_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pacing: Pacing = Pacing(),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update monthly invoice, late payment and failed payment totals as invoices and corrections arrive."""
    is_failed = col("payment_failed") == 1
    amounts = {
        "n_invoices": lit(1),
        "invoiced_amount": col("invoice_amount"),
        "n_late": flag(is_late_payment(settings.lifecycle)),
        "n_failed": flag(is_failed),
        "failed_amount": when(is_failed, col("invoice_amount")),
    }
    folder = resolve_output_folder(spark, input_dir, output_dir) / "billing_totals"
    pin_rules(folder, {"late_payment_days": settings.lifecycle.late_payment_days})
    job = RunningTotals(
        folder, ["month", "company_id"], latest_versions, "month", amounts
    )
    return job.run(stream_deliveries(spark, input_dir, [BILLING], pacing), pacing)


def stream_churn_by_tier(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Maintain churn and active MRR per plan tier as account updates arrive."""
    amounts = {
        "n_companies": lit(1),
        "n_churned": flag(has_churned()),
        "active_mrr": when(is_active(), col("mrr")),
    }
    columns = ["company_id", "plan_tier", "is_churned", "mrr", *EDIT_ORDER]
    folder = resolve_output_folder(spark, input_dir, output_dir) / "tier_totals"
    job = RunningTotals(folder, ["company_id"], latest_edits, "plan_tier", amounts)
    if not job.has_result():
        job.absorb(
            to_baseline_edits(load_companies(spark, input_dir)).select(columns),
            BEFORE_FIRST_BATCH,
        )
    updates_df = stream_table(
        spark, input_dir, COMPANY_UPDATES, pacing.max_files_per_batch
    )
    tier_totals_df = job.run(updates_df.select(columns), pacing).filter(
        col("n_companies") > 0
    )
    rate = round_even(churn_rate(), 3).alias("churn_rate")
    return tier_totals_df.select(
        "plan_tier", "n_companies", "n_churned", rate, "active_mrr"
    )
