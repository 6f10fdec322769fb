"""Save and load the churn model and its training settings in a run's output folder."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame

from seatwise.model.churn_model import ChurnModel
from seatwise.settings import ModelRules
from seatwise.sources.files import read_csv, write_csv, write_report
from seatwise.sources.folders import Location
from seatwise.sources.schemas import CHURN_MODEL

MODEL_TABLE = "churn_model.csv"
MODEL_RULES = "churn_model_rules.json"


def save_model(
    model: ChurnModel, folder: Location, rules: ModelRules = ModelRules()
) -> DataFrame:
    """Save a model to ``folder`` and return its terms, read back from storage."""
    write_report(json.dumps(asdict(rules)), folder / MODEL_RULES)
    return write_csv(model.to_table(folder.spark), folder / MODEL_TABLE)


def read_model(folder: Location) -> ChurnModel:
    """Load the model that a training run saved to ``folder``."""
    return ChurnModel.from_table(read_csv(folder / MODEL_TABLE, CHURN_MODEL.schema))


def read_model_rules(folder: Location) -> ModelRules:
    """Load the saved model's training settings, including those that determine its train/test split."""
    values = json.loads(
        folder.spark.read.text((folder / MODEL_RULES).path).first().value
    )
    return ModelRules(**{**values, "features": tuple(values["features"])})
