"""Incremental refresh of the stored health table, avoiding a full scan of the history."""

from __future__ import annotations

import logging
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from seatwise.operators.deliveries import (
    filter_by_load_time,
    is_loaded_since,
    union_deliveries,
)
from seatwise.operators.relational import union_by_name
from seatwise.plans.account_state import HealthStore
from seatwise.plans.stages import load_companies
from seatwise.settings import DEFAULTS, Settings
from seatwise.sources.arrivals import FileChanges
from seatwise.sources.folders import resolve_output_folder
from seatwise.sources.inputs import input_fingerprint, read_feeds
from seatwise.sources.schemas import COMPANIES, FEEDS

log = logging.getLogger(__name__)

# Day of the month of the first run after month-end close.
FIRST_RUN_DAY = 4


def incremental_health_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    first_cutoff: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rescore only the accounts with changes since the last run, and report which became At-Risk.

    A change is any row in an unprocessed file, regardless of load time, or an update to the account record.
    If the table does not exist yet, it is bootstrapped from rows loaded before ``first_cutoff``, and the
    remaining rows are applied incrementally. A rewritten or deleted file triggers a full rebuild, in which
    accounts whose results differ count as rescored. The file manifest is committed atomically with the
    scores, so an interrupted run loses no data. Nothing is written if the inputs are unchanged.
    """
    folder = resolve_output_folder(spark, input_dir, output_dir) / "current_health"
    store = HealthStore(folder, settings.health)
    file_changes = FileChanges.since(
        store.table.notes.get("files"), folder, input_dir, FEEDS
    )
    input_state = {
        "files": file_changes.listing,
        "accounts": input_fingerprint(spark, input_dir, [COMPANIES]),
    }
    companies = load_companies(spark, input_dir)
    feeds = read_feeds(spark, input_dir)

    if not store.table.version:
        cutoff = first_cutoff or datetime.combine(
            settings.calendar.month(1).replace(day=FIRST_RUN_DAY), time.min
        )
        initial_load = union_deliveries(
            {feed: filter_by_load_time(df, None, cutoff) for feed, df in feeds.items()}
        )
        store.rescore(
            union_by_name([initial_load, companies.select("company_id")]),
            companies,
            cutoff=cutoff.isoformat(),
            **input_state,
        )

    last_state = store.table.notes
    if file_changes.any_withdrawn:
        log.warning(
            "Files that %s rests on were rewritten or removed; reading all rows again",
            folder.path,
        )
        store.rebuild(union_deliveries(feeds), companies, **input_state)
    elif last_state != input_state:
        is_unprocessed = file_changes.is_new()
        if "cutoff" in last_state:
            past_cutoff = is_loaded_since(datetime.fromisoformat(last_state["cutoff"]))
            is_unprocessed = (
                past_cutoff
                if last_state["files"] == file_changes.listing
                else past_cutoff | is_unprocessed
            )
        updates = union_deliveries(read_feeds(spark, input_dir, only=is_unprocessed))
        if last_state["accounts"] != input_state["accounts"]:
            updates = union_by_name([updates, store.outdated_accounts(companies)])
        store.rescore(updates, companies, **input_state)
    return store.last_change()
