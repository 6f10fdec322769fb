"""Plain-text reports, built from small summary DataFrames and never from account-level tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from seatwise.model.evaluation import build_classification_report
from seatwise.session import map_concurrently, create_literal_df
from seatwise.sources.files import write_report
from seatwise.sources.folders import Location

log = logging.getLogger(__name__)

# Users and downstream scripts depend on the headings in this template.
_MODEL_REPORT_TEMPLATE = """\
Churn Model - Logistic Regression (interpretable)
=======================================================
Test Accuracy: {accuracy}
ROC-AUC: {roc_auc}

Confusion Matrix (rows=actual, columns=predicted):
{matrix}

Classification Report:
{classes}

Feature Importance (standardized coefficients):
{importance}"""


def publish_summaries(summaries: Mapping[str, DataFrame], location: Location) -> None:
    """Collect small summaries concurrently and publish them as one report, with a titled table for each."""
    results = map_concurrently(
        location.spark, lambda df: df.collect(), summaries.values()
    )
    sections = [
        f"{title}\n{format_text_table([df.columns, *rows])}"
        for (title, df), rows in zip(summaries.items(), results)
    ]
    publish_report("\n\n".join(sections), location)


def publish_report(report: str, location: Location) -> None:
    """Write a report to ``location`` and log its contents."""
    write_report(report, location)
    log.info("Wrote %s\n%s", location.path, report)


def format_model_report(metrics_df: DataFrame, importance_df: DataFrame) -> str:
    """Format the model's accuracy, AUC, confusion matrix, classification report and feature importance."""
    metrics = metrics_df.first()
    classification_df = build_classification_report(
        create_literal_df(metrics_df.sparkSession, [metrics], metrics_df.schema)
    )
    ranked_df = importance_df.orderBy("driver_rank").drop("driver_rank")
    return _MODEL_REPORT_TEMPLATE.format(
        accuracy=_format_cell(metrics.accuracy),
        roc_auc=_format_cell(metrics.roc_auc),
        matrix=format_text_table([(metrics.tn, metrics.fp), (metrics.fn, metrics.tp)]),
        classes=format_text_table(
            [
                ("", "precision", "recall", "f1-score", "support"),
                *classification_df.collect(),
            ]
        ),
        importance=format_text_table([ranked_df.columns, *ranked_df.collect()]),
    )


def format_text_table(rows: Sequence[Sequence[Any]]) -> str:
    """Format rows as right-aligned columns, with three decimal places for floats and blanks for nulls."""
    cells = [[_format_cell(value) for value in row] for row in rows]
    widths = [max(map(len, column)) for column in zip(*cells)]
    return "\n".join(
        "  ".join(cell.rjust(width) for cell, width in zip(row, widths))
        for row in cells
    )


def _format_cell(value: Any) -> str:
    if value is None:
        return ""
    return f"{value:.3f}" if isinstance(value, float) else str(value)
