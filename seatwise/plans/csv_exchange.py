"""Jobs that ingest reseller CSV files and export the source tables as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from seatwise.operators import csv_checks
from seatwise.operators.expansion import with_actions
from seatwise.operators.health import build_health_table
from seatwise.operators.quality import profile_columns
from seatwise.operators.relational import union_by_name, union_with_label
from seatwise.plans.modelling import churn_model_fit
from seatwise.plans.stages import load_companies, load_months
from seatwise.plans.stored_model import read_model
from seatwise.session import map_concurrently
from seatwise.settings import DEFAULTS, Settings
from seatwise.sources.files import read_parquet, write_csv, write_parquet
from seatwise.sources.folders import (
    Location,
    resolve_output_folder,
    create_scratch_folder,
)
from seatwise.sources.schemas import COMPANIES, FEEDS, SOURCE_TABLES, Table
from seatwise.sources.text_lines import read_csv_lines

RESELLER_HEALTH_TABLE = "reseller_health.csv"
QUARANTINE_TABLE = "quarantine.parquet"


def load_companies_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid lines from all account files to a typed table, and quarantine invalid lines."""
    folder = resolve_output_folder(spark, input_dir, output_dir) / "account_files"
    return _write_typed_tables(read_csv_lines(spark, input_dir), (COMPANIES,), folder)[
        COMPANIES
    ]


def load_monthly_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid lines from all monthly files to one typed table per feed, and quarantine invalid lines.

    Returns the union of the three tables, with a ``feed`` column identifying each row's source.
    """
    folder = resolve_output_folder(spark, input_dir, output_dir) / "monthly_files"
    feed_tables = _write_typed_tables(read_csv_lines(spark, input_dir), FEEDS, folder)
    return union_by_name(
        df.select(
            *csv_checks.LINE_KEY, lit(feed.name).alias("feed"), *feed.csv_schema.names
        )
        for feed, df in feed_tables.items()
    )


def csv_quarantine(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every line that fails validation, with the rejection reason, so that the sender can fix it."""
    folder = resolve_output_folder(spark, input_dir, output_dir)
    validated = csv_checks.validate_records(read_csv_lines(spark, input_dir))
    return write_parquet(
        csv_checks.get_rejected_rows(validated), folder / QUARANTINE_TABLE
    )


def infer_csv_types(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer each file's column types from all its lines to detect schema drift in a sender's files."""
    return csv_checks.infer_types(read_csv_lines(spark, input_dir))


def health_from_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score reseller accounts directly from their CSV files, and write the health and quarantine tables."""
    folder = resolve_output_folder(spark, input_dir, output_dir)
    lines = stage_validated_lines(read_csv_lines(spark, input_dir))
    write_parquet(csv_checks.get_rejected_rows(lines), folder / QUARANTINE_TABLE)
    health = build_health_table(*csv_checks.merge_csv_inputs(lines), settings.health)
    return write_csv(health, folder / RESELLER_HEALTH_TABLE)


def score_new_accounts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply a saved churn model and the expansion rules to reseller accounts.

    ``model_dir`` is the output folder of an earlier training run. If omitted, a model is first trained
    on first-party accounts and saved. The new accounts never influence the model or its feature scaling.
    """
    if model_dir is None:
        model_dir = resolve_output_folder(spark, input_dir, output_dir).path
        churn_model_fit(spark, input_dir, model_dir, settings=settings)
    model = read_model(Location(spark, model_dir))
    health = build_health_table(
        *csv_checks.merge_csv_inputs(
            stage_validated_lines(read_csv_lines(spark, input_dir))
        ),
        settings.health,
    )
    return with_actions(health, model.probability(), settings.expansion).select(
        "company_id",
        *model.scaling.features,
        "health_score",
        "churn_probability",
        "expansion_score",
        "expansion_flag",
        "action_quadrant",
    )


def export_source_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the accounts and the latest monthly rows as CSV, then read the files back and profile them.

    The output folder can itself serve as an input folder.
    """
    folder = resolve_output_folder(spark, input_dir, output_dir)

    def export_table(table: Table) -> tuple[str, DataFrame]:
        df = (
            load_companies(spark, input_dir)
            if table is COMPANIES
            else load_months(spark, input_dir, table)
        )
        return table.name, profile_columns(
            write_csv(df.select(table.csv_schema.names), folder / f"{table.name}.csv")
        )

    return union_with_label(
        "table_name", dict(map_concurrently(spark, export_table, SOURCE_TABLES))
    )


def stage_validated_lines(lines: DataFrame) -> DataFrame:
    """Validate and cast every line once, and write the result to a staging table partitioned by destination.

    Including the header detection pass, the source is scanned twice regardless of the number of output tables.
    """
    staging_folder = create_scratch_folder(lines.sparkSession, "lines")
    typed_lines = csv_checks.cast_lines(csv_checks.validate_lines(lines))
    typed_lines.write.partitionBy("destination").parquet(staging_folder.path)
    return read_parquet(staging_folder, typed_lines.schema)


def _write_typed_tables(
    lines: DataFrame, tables: tuple[Table, ...], folder: Location
) -> dict[Table, DataFrame]:
    """Write the valid and rejected lines for ``tables``, and return the typed tables read back from storage."""
    lines = stage_validated_lines(
        lines.filter(
            ~col("feed").isin(
                [table.name for table in SOURCE_TABLES if table not in tables]
            )
        )
    )
    outputs = {
        f"{table.name}.parquet": csv_checks.get_valid_rows(lines, table)
        for table in tables
    }
    outputs[QUARANTINE_TABLE] = csv_checks.get_rejected_rows(lines)
    stored = map_concurrently(
        folder.spark, lambda name: write_parquet(outputs[name], folder / name), outputs
    )
    return dict(zip(tables, stored))
