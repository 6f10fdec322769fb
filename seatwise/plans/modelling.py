"""The modelling job, which builds the final account table from the health table, and its intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatwise.model import evaluation
from seatwise.model.churn_model import ChurnModel
from seatwise.model.scaling import Scaling
from seatwise.model.split import summarize_class_balance, draw_split
from seatwise.model.training import Trained, train
from seatwise.operators import action_reports
from seatwise.plans.scoring import HEALTH_COPY, HEALTH_TABLE
from seatwise.plans.stages import (
    build_final_table,
    load_companies,
    load_health,
    load_model,
    load_trained,
)
from seatwise.plans.stored_model import save_model
from seatwise.plans.text_reports import (
    format_model_report,
    publish_report,
    publish_summaries,
)
from seatwise.session import checkpointed, create_literal_df, run_concurrently
from seatwise.settings import DEFAULTS, Settings
from seatwise.sources.files import read_csv, read_parquet, write_csv, write_parquet
from seatwise.sources.folders import Location, resolve_output_folder
from seatwise.sources.schemas import FEATURE_IMPORTANCE, FEATURES_FINAL, FEATURES_HEALTH

FINAL_TABLE = "features_final.csv"
FINAL_COPY = "features_final.parquet"
IMPORTANCE_TABLE = "churn_feature_importance.csv"
MODEL_REPORT = "churn_model_report.txt"
ACTION_REPORT = "action_report.txt"


def features_final(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each account's churn probability, expansion score and flag, and action quadrant.

    Writes a fresh health table and runs ``model_accounts`` on it.
    """
    folder = resolve_output_folder(spark, input_dir, output_dir)
    health = write_parquet(
        load_health(spark, input_dir, settings), folder / HEALTH_COPY
    )
    tasks = [
        lambda: model_accounts(folder, settings),
        lambda: write_csv(health, folder / HEALTH_TABLE),
    ]
    return run_concurrently(spark, *tasks)[0]


def model_accounts(folder: Location, settings: Settings = DEFAULTS) -> DataFrame:
    """Train on the health table in ``folder``, and write the final table, the model and its reports there."""
    trained = train(
        read_parquet(folder / HEALTH_COPY, FEATURES_HEALTH.schema), settings.model
    )
    final_df = build_final_table(trained, settings)
    run_concurrently(
        folder.spark,
        lambda: write_csv(final_df, folder / FINAL_TABLE),
        lambda: write_parquet(final_df, folder / FINAL_COPY),
        lambda: _publish_model_report(trained, folder),
        lambda: _publish_action_report(final_df, folder),
        lambda: _write_feature_importance(trained.model, folder),
        lambda: save_model(trained.model, folder, trained.rules),
    )
    return read_csv(folder / FINAL_TABLE, FEATURES_FINAL.schema)


def standardized_features(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each account's churn label and its model features as z-scores."""
    health = load_health(spark, input_dir, settings)
    accounts = checkpointed(
        health.select("company_id", "is_churned", *settings.model.features)
    )
    scaling = Scaling.measure(accounts, settings.model.features)
    scaled_columns = [
        scaling.standardized(name).alias(f"z_{name}") for name in scaling.features
    ]
    return accounts.select("company_id", "is_churned", *scaled_columns)


def stratified_split(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each account's assignment in the stratified train/test split."""
    companies = load_companies(spark, input_dir)
    is_test = draw_split(companies, settings.model).is_test()
    return companies.select("company_id", "is_churned", is_test.alias("is_test"))


def class_weights(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the class weights that balance churned and retained accounts during training."""
    return summarize_class_balance(load_companies(spark, input_dir), settings.model)


def churn_model_fit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train the churn model and save its coefficients and scaling parameters, so scoring needs no refit."""
    folder = resolve_output_folder(spark, input_dir, output_dir)
    trained = load_model(spark, input_dir, settings)
    return save_model(trained.model, folder, trained.rules)


def churn_predictions(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each account's unrounded churn probability and predicted label."""
    predictions = load_trained(spark, input_dir, settings).predictions()
    return predictions.select(
        "company_id", "is_churned", "is_test", "probability", "prediction"
    )


def churn_model_metrics(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the model on the test set: confusion matrix, accuracy and AUC."""
    return evaluation.metrics(
        load_model(spark, input_dir, settings).held_out(), settings.model.target_auc
    )


def churn_class_report(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the model's precision, recall and F1 on the test set, per class and averaged."""
    return evaluation.build_classification_report(
        evaluation.compute_confusion_matrix(
            load_model(spark, input_dir, settings).held_out()
        )
    )


def churn_drivers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank the churn model's features by importance and write the ranking."""
    folder = resolve_output_folder(spark, input_dir, output_dir)
    return _write_feature_importance(
        load_model(spark, input_dir, settings).model, folder
    )


def churn_model_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the model's text report and return its numbered lines."""
    folder = resolve_output_folder(spark, input_dir, output_dir)
    report = _publish_model_report(load_model(spark, input_dir, settings), folder)
    return create_literal_df(
        spark, enumerate(report.splitlines(), start=1), "line_no int, line string"
    )


def _write_feature_importance(model: ChurnModel, folder: Location) -> DataFrame:
    importance = model.importance(folder.spark)
    sorted_importance = importance.coalesce(1).sortWithinPartitions("driver_rank")
    write_csv(
        sorted_importance.select(FEATURE_IMPORTANCE.columns), folder / IMPORTANCE_TABLE
    )
    return importance


def _publish_model_report(trained: Trained, folder: Location) -> str:
    metrics = evaluation.metrics(trained.held_out(), trained.rules.target_auc)
    report = format_model_report(metrics, trained.model.importance(folder.spark))
    publish_report(report, folder / MODEL_REPORT)
    return report


def _publish_action_report(final_df: DataFrame, folder: Location) -> None:
    summaries = {
        "Expansion": action_reports.upsell_summary(final_df),
        "Action quadrants": action_reports.summarize_by_quadrant(final_df).orderBy(
            "action_quadrant"
        ),
        "Churn probability by segment": action_reports.risk_by_segment(final_df),
    }
    publish_summaries(summaries, folder / ACTION_REPORT)
