"""Alerts for accounts whose active users have dropped by at least 50%."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, collect_list, first, inline, struct, when

from seatwise.functions.numeric import relative_change
from seatwise.plans.account_state import AccountStateTable, pack_months
from seatwise.settings import DEFAULTS, Settings
from seatwise.sources.folders import Location, resolve_output_folder, pin_rules
from seatwise.sources.schemas import ACCOUNT_MONTH_KEY, USAGE
from seatwise.streaming.job import Pacing, StreamJob, stream_deliveries


def with_alert(monthly_df: DataFrame, n: int) -> DataFrame:
    """Add an ``alert`` column, set when active users are at most half the baseline and null otherwise.

    The baseline is the first row in a trailing window of the account's last ``n`` monthly rows, including
    the current one.
    """
    trailing_window = (
        Window.partitionBy("company_id").orderBy("month").rowsBetween(1 - n, 0)
    )
    users = col("active_users")
    baseline = col("baseline_users")
    has_halved = (baseline > 0) & (users.cast("decimal(19,0)") * 2 <= baseline)
    trend = relative_change(baseline, users).alias("usage_trend_pct")
    alert = struct("month", users, "baseline_month", baseline, trend)
    baseline_columns = {
        "baseline_month": first("month").over(trailing_window),
        "baseline_users": first(users).over(trailing_window),
    }
    return monthly_df.withColumns(baseline_columns).withColumn(
        "alert", when(has_halved, alert)
    )


class UsageAlerts(StreamJob):
    """Recomputes alerts from the full usage history of the accounts in each micro-batch.

    A late-arriving month shifts the baselines of subsequent months, so it can also raise, change or
    invalidate their alerts.
    """

    def __init__(self, folder: Location, recent_months: int) -> None:
        super().__init__(folder)
        pin_rules(folder, {"recent_months": recent_months})
        self._recent_months = recent_months
        self._accounts = AccountStateTable(folder / "accounts")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        monthly_df = self._accounts.months_with(batch)
        by_account = with_alert(monthly_df, self._recent_months).groupBy("company_id")
        self._accounts.upsert(
            by_account.agg(
                collect_list("alert").alias("alerts"), pack_months(monthly_df)
            )
        )

    def has_result(self) -> bool:
        return self._accounts.version > 0

    def result(self) -> DataFrame:
        return self._accounts.read().select("company_id", inline("alerts"))


def stream_usage_drop_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pacing: Pacing = Pacing(),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Raise an alert when an account's active users halve, and retract it if later rows invalidate it."""
    job = UsageAlerts(
        resolve_output_folder(spark, input_dir, output_dir) / "usage_alerts",
        settings.health.recent_months,
    )
    usage_df = stream_deliveries(spark, input_dir, [USAGE], pacing)
    return job.run(
        usage_df.select(*ACCOUNT_MONTH_KEY, "active_users", USAGE.version), pacing
    )
