"""The weekly pipeline: scoring, modelling and acceptance checks, resumable after an interruption."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from seatwise.functions.aggregates import total
from seatwise.model.acceptance import run_acceptance_checks
from seatwise.operators.health import is_at_risk
from seatwise.operators.relational import union_by_name
from seatwise.plans.modelling import (
    ACTION_REPORT,
    FINAL_COPY,
    FINAL_TABLE,
    IMPORTANCE_TABLE,
    MODEL_REPORT,
    model_accounts,
)
from seatwise.plans.scoring import (
    HEALTH_COPY,
    HEALTH_REPORT,
    HEALTH_TABLE,
    features_health,
)
from seatwise.plans.stages import restore_trained
from seatwise.plans.stored_model import MODEL_RULES, MODEL_TABLE
from seatwise.settings import DEFAULTS, Settings
from seatwise.sources.files import read_csv_header, read_csv, read_parquet, write_csv
from seatwise.sources.folders import (
    CommitLog,
    Location,
    fingerprint_files,
    resolve_output_folder,
)
from seatwise.sources.inputs import check_schemas, input_fingerprint
from seatwise.sources.schemas import (
    ACCEPTANCE_CHECKS,
    FEATURE_IMPORTANCE,
    FEATURES_FINAL,
    FEATURES_HEALTH,
    SOURCE_TABLES,
    Table,
)

log = logging.getLogger(__name__)

CHECKS_TABLE = "acceptance_checks.csv"


def full_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate the input schemas, score all accounts, train the model and write all tables and reports.

    Safe to rerun after an interruption or on new inputs: a stage is skipped only if its inputs, settings and
    outputs are unchanged since it last completed. Each failed acceptance check, such as a coefficient with the
    wrong sign, is logged as a warning. Returns row and column counts read back from each output table.
    """
    folder = resolve_output_folder(spark, input_dir, output_dir)
    check_schemas(spark, input_dir, SOURCE_TABLES)
    health_fingerprint = _run_stage(
        folder,
        "scoring",
        basis=f"{input_fingerprint(spark, input_dir, SOURCE_TABLES)} under {settings.health}",
        outputs=[HEALTH_TABLE, HEALTH_COPY, HEALTH_REPORT],
        work=lambda: features_health(spark, input_dir, folder.path, settings=settings),
    )
    model_fingerprint = _run_stage(
        folder,
        "modelling",
        basis=f"{health_fingerprint} under {settings.model} and {settings.expansion}",
        outputs=[
            FINAL_TABLE,
            FINAL_COPY,
            IMPORTANCE_TABLE,
            MODEL_TABLE,
            MODEL_RULES,
            MODEL_REPORT,
            ACTION_REPORT,
        ],
        work=lambda: model_accounts(folder, settings),
    )
    _run_stage(
        folder,
        "acceptance",
        basis=model_fingerprint,
        outputs=[CHECKS_TABLE],
        work=lambda: _write_checks(folder),
    )
    for check in _read_checks(folder).filter(~col("passed")).collect():
        log.warning(
            "The refresh in %s fails the check %s with %s",
            folder.path,
            check.check_name,
            check.observed,
        )
    output_tables = {
        HEALTH_TABLE: FEATURES_HEALTH,
        FINAL_TABLE: FEATURES_FINAL,
        IMPORTANCE_TABLE: FEATURE_IMPORTANCE,
    }
    return union_by_name(
        _compute_table_stats(folder / name, table)
        for name, table in output_tables.items()
    )


def refresh_acceptance_checks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate the weekly run's coefficient signs, AUC and health scores.

    This is the last stage of ``full_refresh``; any incomplete or stale stages in ``output_dir`` run first. The
    checks read the stored model and tables. A failed check logs a warning and leaves those outputs unchanged.
    """
    folder = resolve_output_folder(spark, input_dir, output_dir)
    full_refresh(spark, input_dir, folder.path, settings=settings)
    return _read_checks(folder)


def _write_checks(folder: Location) -> None:
    final_df = read_parquet(folder / FINAL_COPY, FEATURES_FINAL.schema)
    write_csv(
        run_acceptance_checks(restore_trained(final_df, folder), final_df),
        folder / CHECKS_TABLE,
    )


def _read_checks(folder: Location) -> DataFrame:
    return read_csv(folder / CHECKS_TABLE, ACCEPTANCE_CHECKS.schema)


def _run_stage(
    folder: Location,
    name: str,
    basis: str,
    outputs: Sequence[str],
    work: Callable[[], object],
) -> str:
    """Run a stage unless it is up to date, and return the fingerprint of its outputs.

    The fingerprint is committed last, so partially written or modified outputs never match it.
    """
    commit_log = CommitLog(folder / "_stages" / name)
    locations = [folder / output for output in outputs]
    last_commit = commit_log.latest()
    has_cached_outputs = last_commit.get("basis") == basis and all(
        location.exists() for location in locations
    )
    if has_cached_outputs and last_commit["outputs"] == fingerprint_files(locations):
        log.info("The %s stage is up to date", name)
        return last_commit["outputs"]
    work()
    output_fingerprint = fingerprint_files(locations)
    commit_log.append({"basis": basis, "outputs": output_fingerprint})
    return output_fingerprint


def _compute_table_stats(location: Location, table: Table) -> DataFrame:
    agg_exprs = [
        lit(table.name).alias("output_name"),
        count("*").alias("n_rows"),
        lit(len(read_csv_header(location))).alias("n_columns"),
    ]
    if "health_segment" in table.columns:
        agg_exprs += [
            count_if(is_at_risk()).alias("n_at_risk"),
            total("mrr").alias("total_mrr"),
        ]
    return read_csv(location, table.schema).agg(*agg_exprs)
