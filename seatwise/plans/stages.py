"""Loaders for the intermediate tables shared by multiple jobs.

If the input folder contains source tables, the intermediate tables are computed from them. If it is the output
of a previous run, the stored health table, final table and model are read instead. Reports then share one scan
of the feeds and one model fit, and stay consistent with the stored tables regardless of their model settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatwise.errors import InputError
from seatwise.model.churn_model import ChurnModel
from seatwise.model.split import draw_split
from seatwise.model.training import Trained, train
from seatwise.operators.deliveries import account_months
from seatwise.operators.expansion import ACTION_INPUTS, with_actions
from seatwise.operators.health import build_health_table
from seatwise.plans.stored_model import read_model, read_model_rules
from seatwise.session import checkpointed, run_concurrently
from seatwise.settings import Settings
from seatwise.sources.folders import Location
from seatwise.sources.inputs import find, read_feeds, read_table
from seatwise.sources.schemas import (
    COMPANIES,
    FEATURES_FINAL,
    FEATURES_HEALTH,
    FEEDS,
    Feed,
    Table,
)


def load_companies(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, COMPANIES)


def load_months(spark: SparkSession, input_dir: str, *feeds: Feed) -> DataFrame:
    """Build the account-month table from the given feeds (all three by default)."""
    return account_months(read_feeds(spark, input_dir, feeds or FEEDS))


def load_health(spark: SparkSession, input_dir: str, settings: Settings) -> DataFrame:
    """Return the health table as a lazy plan, so Spark can prune the measures a report does not use."""
    if is_stored(spark, input_dir, FEATURES_HEALTH):
        return read_table(spark, input_dir, FEATURES_HEALTH)
    return build_health_table(
        load_companies(spark, input_dir), load_months(spark, input_dir), settings.health
    )


def load_model(spark: SparkSession, input_dir: str, settings: Settings) -> Trained:
    """Return the churn model and test results without checkpointing, for jobs with no account-level output."""
    health_df = load_health(spark, input_dir, settings)
    if is_stored(spark, input_dir, FEATURES_FINAL):
        return restore_trained(health_df, Location(spark, input_dir))
    return train(health_df, settings.model)


def restore_trained(health_df: DataFrame, folder: Location) -> Trained:
    """Restore the model in ``folder`` without refitting, paired with the health table it was trained on."""
    return train(health_df, read_model_rules(folder), fitted=read_model(folder))


def load_trained(
    spark: SparkSession, input_dir: str, settings: Settings, *columns: str
) -> Trained:
    """Return the churn model and its accounts, including the scoring inputs and the given health ``columns``."""
    if is_stored(spark, input_dir, FEATURES_FINAL):
        return load_model(spark, input_dir, settings)
    health_df = load_health(spark, input_dir, settings)
    required = {"company_id", "mrr", *settings.model.features, *ACTION_INPUTS, *columns}
    return _checkpoint_and_train(
        health_df.select([name for name in health_df.columns if name in required]),
        settings,
    )


def _checkpoint_and_train(health_df: DataFrame, settings: Settings) -> Trained:
    """Train on a checkpoint of ``health_df`` to avoid recomputing it when the same accounts are scored."""
    rules = settings.model
    accounts_df, split = run_concurrently(
        health_df.sparkSession,
        lambda: checkpointed(health_df),
        lambda: draw_split(health_df, rules),
    )
    return train(accounts_df, rules, split)


def build_final_table(trained: Trained, settings: Settings) -> DataFrame:
    """Add each account's churn probability, expansion score, flag and quadrant to the health table."""
    return with_actions(
        trained.accounts, trained.model.probability(), settings.expansion
    )


def load_final(
    spark: SparkSession, input_dir: str, settings: Settings, *columns: str
) -> DataFrame:
    """Return the final table with at least the ID, revenue, label, scores, actions and given health ``columns``."""
    if is_stored(spark, input_dir, FEATURES_FINAL):
        return read_table(spark, input_dir, FEATURES_FINAL)
    return build_final_table(
        load_trained(spark, input_dir, settings, *columns), settings
    )


def load_final_with_model(
    spark: SparkSession, input_dir: str, settings: Settings
) -> tuple[DataFrame, ChurnModel]:
    """Return the same table as ``load_final``, along with the model that scored it."""
    if is_stored(spark, input_dir, FEATURES_FINAL):
        return read_table(spark, input_dir, FEATURES_FINAL), read_model(
            Location(spark, input_dir)
        )
    trained = load_trained(spark, input_dir, settings)
    return build_final_table(trained, settings), trained.model


def is_stored(spark: SparkSession, input_dir: str, table: Table) -> bool:
    """Return whether the folder contains ``table`` instead of source tables. Raise if it is partially written."""
    location = (
        None if find(spark, input_dir, COMPANIES) else find(spark, input_dir, table)
    )
    if location and location.is_folder() and not (location / "_SUCCESS").exists():
        raise InputError(f"{location.path} was not written completely")
    return location is not None
