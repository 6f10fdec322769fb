"""Build the tables for the five dashboard pages and publish them atomically as one release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from seatwise.model import evaluation
from seatwise.model.training import Trained
from seatwise.operators import action_reports, health_reports
from seatwise.operators.accounts import churn_by_category
from seatwise.operators.relational import union_by_name
from seatwise.plans.stages import build_final_table, is_stored, load_final, load_trained
from seatwise.session import map_concurrently
from seatwise.settings import DEFAULTS, Settings
from seatwise.sources.files import write_parquet
from seatwise.sources.folders import (
    CommitLog,
    Location,
    generate_unique_name,
    resolve_output_folder,
)
from seatwise.sources.schemas import FEATURES_FINAL, FEATURES_HEALTH

DASHBOARD = "dashboard"


def dashboard_dataset_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish every dashboard table from one scoring run and one model, and return the release manifest.

    Tables are written to a new release folder, which is committed only after all writes succeed. Readers use
    ``read_dashboard_table``, so they never see mixed or partial releases.
    """
    folder = resolve_output_folder(spark, input_dir, output_dir) / DASHBOARD
    release = generate_unique_name("release")
    trained = load_trained(spark, input_dir, settings, *FEATURES_HEALTH.columns)
    has_final_table = is_stored(spark, input_dir, FEATURES_FINAL)
    accounts = (
        load_final(spark, input_dir, settings)
        if has_final_table
        else build_final_table(trained, settings)
    )
    stored_accounts = write_parquet(accounts, folder / release / "features_final")

    def write_page_table(entry: tuple[str, str, DataFrame]) -> DataFrame:
        page, name, df = entry
        return _build_manifest_row(
            page, name, write_parquet(df, folder / release / name)
        )

    page_tables = _build_page_tables(stored_accounts, trained, settings)
    entries = [
        (page, name, df)
        for page, tables in page_tables.items()
        for name, df in tables.items()
    ]
    manifest_rows = map_concurrently(spark, write_page_table, entries)
    CommitLog(folder).append({"release": release})
    return union_by_name(
        [
            *manifest_rows,
            _build_manifest_row("action_list", "features_final", stored_accounts),
        ]
    )


def read_dashboard_table(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a table from the current release."""
    folder = Location(spark, output_dir) / DASHBOARD
    latest_commit = CommitLog(folder).latest()
    if not latest_commit:
        raise FileNotFoundError(
            f"No dashboard release has been published in {output_dir}"
        )
    return spark.read.parquet((folder / latest_commit["release"] / name).path)


def _build_page_tables(
    accounts: DataFrame, trained: Trained, settings: Settings
) -> dict[str, dict[str, DataFrame]]:
    model, list_sizes = trained.model, settings.lists
    riskiest_accounts = action_reports.riskiest_accounts(
        accounts, model.contributions(), list_sizes.riskiest_accounts
    )
    return {
        "overview": {
            "executive_overview": action_reports.overview(accounts),
            "segment_summary": health_reports.segment_summary(accounts),
            "revenue_at_risk": health_reports.revenue_at_risk(accounts),
        },
        "health_drivers": {
            "health_drivers": health_reports.dimension_means(accounts),
            "health_score_distribution": health_reports.score_distribution(accounts),
        },
        "churn_risk": {
            "churn_risk_reasons": riskiest_accounts,
            "active_account_explanations": action_reports.explain_churn_predictions(
                accounts, model.intercept, model.contributions()
            ),
            "churn_drivers": model.importance(accounts.sparkSession),
            "churn_model_metrics": evaluation.metrics(
                trained.held_out(), settings.model.target_auc
            ),
            "churn_by_tier_and_size": churn_by_category(
                accounts, ["plan_tier", "company_size"]
            ),
            "probability_by_segment": action_reports.risk_by_segment(accounts),
        },
        "expansion": {
            "expansion_targets": action_reports.upsell_targets(
                accounts, list_sizes.upsell_targets
            ),
            "expansion_summary": action_reports.upsell_summary(accounts),
            "quadrant_summary": action_reports.summarize_by_quadrant(accounts),
        },
        "action_list": {
            "account_action_list": action_reports.contact_list(
                accounts, list_sizes.contacts_per_quadrant
            ),
        },
    }


def _build_manifest_row(page: str, name: str, df: DataFrame) -> DataFrame:
    return df.agg(
        lit(page).alias("page"),
        lit(name).alias("table_name"),
        count("*").alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
    )
