"""Idempotent jobs that merge new, late-arriving and corrected rows into stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, time
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from seatwise.operators.accounts import (
    EDIT_ORDER,
    to_baseline_edits,
    is_edit,
    latest_edits,
    update_by_key,
    with_merge_action,
)
from seatwise.operators.deliveries import (
    delivered,
    latest_versions,
    filter_by_load_time,
    union_deliveries,
)
from seatwise.operators.relational import union_by_name
from seatwise.operators.versions import MOMENT_COLUMN, number_versions, to_scd2_versions
from seatwise.plans.stages import load_companies
from seatwise.settings import DEFAULTS, Settings
from seatwise.sources.arrivals import FileChanges
from seatwise.sources.files import write_parquet
from seatwise.sources.folders import resolve_output_folder
from seatwise.sources.inputs import input_fingerprint, read_feeds, read_table
from seatwise.sources.keyed_table import KeyedTable
from seatwise.sources.schemas import (
    ACCOUNT_MONTH_KEY,
    CHURN_LABEL,
    COMPANIES,
    COMPANY_UPDATES,
    FEEDS,
)

UPDATED_COMPANIES = "updated_companies.parquet"


def merge_monthly_facts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cutoffs: Sequence[datetime] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge the latest usage, support and billing data for each account and month into one stored table.

    Rows are merged in batches by load time, split at ``cutoffs`` (by default, the start and end of the
    calendar's last month). A restart on the same inputs resumes after the last committed batch. Subsequent
    runs read only new or modified files, so processed files can be expired from the input folder.
    """
    folder = resolve_output_folder(spark, input_dir, output_dir) / "account_months"
    table = KeyedTable(folder, ACCOUNT_MONTH_KEY, sort_by=["company_id"])
    if cutoffs is None:
        cutoffs = [
            datetime.combine(settings.calendar.month(offset), time.min)
            for offset in (0, 1)
        ]
    previous_listing = table.notes.get("files")
    file_changes = FileChanges.since(previous_listing, folder, input_dir, FEEDS)
    batches = (
        list(pairwise([None, *sorted(cutoffs), None])) if file_changes.any_new else []
    )
    run_key = f"{input_fingerprint(spark, input_dir, FEEDS)} after {previous_listing} in {batches}"
    feed_dfs = read_feeds(spark, input_dir, only=file_changes.is_new())

    committed_count = table.notes["batches"] if table.notes.get("run") == run_key else 0
    for batch_number, (start, end) in enumerate(
        batches[committed_count:], start=committed_count + 1
    ):
        batch_df = union_deliveries(
            {feed: filter_by_load_time(df, start, end) for feed, df in feed_dfs.items()}
        )
        listing = (
            file_changes.listing if batch_number == len(batches) else previous_listing
        )
        table.merge(
            batch_df, latest_versions, run=run_key, batches=batch_number, files=listing
        )

    measures = [name for feed in FEEDS for name in feed.measures]
    feed_flags = [delivered(feed).alias(f"has_{feed.topic}") for feed in FEEDS]
    return table.read().select(*ACCOUNT_MONTH_KEY, *measures, *feed_flags)


def apply_churn_updates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the accounts with the churn label and month from their latest edit, even if the new month is null."""
    folder = resolve_output_folder(spark, input_dir, output_dir)
    edits_df = read_table(spark, input_dir, COMPANY_UPDATES).select(
        "company_id", *CHURN_LABEL, *EDIT_ORDER
    )
    updated_df = update_by_key(
        load_companies(spark, input_dir), latest_edits(edits_df), CHURN_LABEL
    )
    return write_parquet(updated_df, folder / UPDATED_COMPANIES)


def upsert_companies(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert account edits into the stored account table and flag new or changed accounts.

    Each stored row tracks its source edit, so a late-arriving edit cannot overwrite a newer one. When
    ``companies`` itself changes, it replaces the stored rows that did not come from an edit.
    """
    folder = resolve_output_folder(spark, input_dir, output_dir) / "accounts"
    table = KeyedTable(folder, ["company_id"], sort_by=["company_id"])
    companies_fingerprint = input_fingerprint(spark, input_dir, [COMPANIES])
    previous_listing = table.notes.get("files")
    file_changes = FileChanges.since(
        previous_listing, folder, input_dir, [COMPANY_UPDATES]
    )
    companies_df = load_companies(spark, input_dir)
    if table.notes.get("accounts") != companies_fingerprint:
        records_df = to_baseline_edits(companies_df)
        if table.version:
            records_df = latest_edits(
                union_by_name([records_df, table.read().filter(is_edit())])
            )
        table.replace(
            records_df, accounts=companies_fingerprint, files=previous_listing
        )
    if file_changes.any_new:
        edits_df = read_table(spark, input_dir, COMPANY_UPDATES, file_changes.is_new())
        table.merge(
            edits_df,
            latest_edits,
            accounts=companies_fingerprint,
            files=file_changes.listing,
        )
    return with_merge_action(table.read(), companies_df)


def account_version_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally maintain the SCD Type 2 history of each account, with a validity period per version.

    No-op edits are stored too, because a late-arriving earlier edit can turn one into a real change.
    A run renumbers only the accounts in new files, or all accounts if ``companies`` has changed.
    It commits in a single write, so an interruption cannot lose or duplicate a version.
    """
    folder = resolve_output_folder(spark, input_dir, output_dir) / "account_versions"
    table = KeyedTable(folder, ["company_id", MOMENT_COLUMN], sort_by=["company_id"])
    file_changes = FileChanges.since(
        table.notes.get("files"), folder, input_dir, [COMPANY_UPDATES]
    )
    metadata = {
        "files": file_changes.listing,
        "accounts": input_fingerprint(spark, input_dir, [COMPANIES]),
    }
    edits_df = read_table(spark, input_dir, COMPANY_UPDATES, file_changes.is_new())
    if table.notes.get("accounts") != metadata["accounts"]:
        stored_edit_dfs = [table.read().filter(is_edit())] if table.version else []
        records_df = union_by_name(
            [
                to_baseline_edits(load_companies(spark, input_dir)),
                edits_df,
                *stored_edit_dfs,
            ]
        )
        table.replace(number_versions(records_df), **metadata)
    elif file_changes.any_new:
        table.upsert(
            number_versions(
                union_by_name(
                    [edits_df, table.lookup(edits_df.select("company_id").distinct())]
                )
            ),
            **metadata,
        )
    return to_scd2_versions(table.read())
