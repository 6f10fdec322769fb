"""Churn model evaluation on DataFrames with ``is_churned``, ``probability`` and ``prediction`` columns.

Each row represents one account, or ``n`` identical accounts if the DataFrame has an ``n`` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    try_divide,
    when,
)

from seatwise.functions.aggregates import total
from seatwise.functions.numeric import round_even, safe_ratio
from seatwise.operators.accounts import has_churned
from seatwise.operators.ranking import roc_auc
from seatwise.operators.relational import explode_cases, merge_summaries

# Maps each confusion matrix cell to its (actual, predicted) labels.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
CLASS_METRICS = ("precision_score", "recall_score", "f1_score")


def compute_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return the confusion matrix as a single row, with 0 for empty cells."""
    return _ensure_count_column(predictions).agg(
        *[
            total(
                "n", (col("is_churned") == actual) & (col("prediction") == predicted)
            ).alias(name)
            for name, (actual, predicted) in CONFUSION_CELLS.items()
        ]
    )


def metrics(predictions: DataFrame, target_auc: float) -> DataFrame:
    """Return one row with the confusion matrix, accuracy, exact AUC and whether the AUC meets ``target_auc``."""
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    auc = round_even(col("roc_auc"), 3)
    auc_df = roc_auc(
        _ensure_count_column(predictions), col("probability"), has_churned(), col("n")
    )
    return merge_summaries(compute_confusion_matrix(predictions), auc_df).select(
        (tn + fp + fn + tp).alias("n_test"),
        (fn + tp).alias("n_test_churned"),
        *CONFUSION_CELLS,
        round_even(_accuracy(), 3).alias("accuracy"),
        auc.alias("roc_auc"),
        coalesce(auc >= target_auc, lit(False)).alias("meets_target"),
    )


def build_classification_report(confusion_matrix: DataFrame) -> DataFrame:
    """Return per-class precision, recall, F1 and support, followed by accuracy and macro and weighted averages.

    Takes the output of ``compute_confusion_matrix``. Ratios with a zero denominator are reported as 0.
    """
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    retained = _compute_class_metrics(tn, fn, fp)
    churned = _compute_class_metrics(tp, fp, fn)
    n = tn + fp + fn + tp
    null_score = lit(None).cast("double")
    macro_avg = {name: (retained[name] + churned[name]) / 2 for name in CLASS_METRICS}
    weighted_avg = {
        name: safe_ratio(
            retained[name] * retained["support"] + churned[name] * churned["support"], n
        )
        for name in CLASS_METRICS
    }
    report = {
        "0": retained,
        "1": churned,
        "accuracy": {
            "precision_score": null_score,
            "recall_score": null_score,
            "f1_score": _accuracy(),
            "support": n,
        },
        "macro avg": {**macro_avg, "support": n},
        "weighted avg": {**weighted_avg, "support": n},
    }
    rounded_metrics = {name: round_even(col(name), 3) for name in CLASS_METRICS}
    return confusion_matrix.select(explode_cases("report_row", report)).withColumns(
        rounded_metrics
    )


def _compute_class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision_score": safe_ratio(tp, tp + fp),
        "recall_score": safe_ratio(tp, tp + fn),
        "f1_score": safe_ratio(2 * tp, 2 * tp + fp + fn),
        "support": tp + fn,
    }


def _accuracy() -> Column:
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    return safe_ratio(tn + tp, tn + fp + fn + tp)


def threshold_sweep(
    predictions: DataFrame, thresholds_pct: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute precision, recall, flagged accounts and flagged MRR at each inclusive probability threshold.

    Requires a ``total_mrr`` column. Rows are pre-aggregated into buckets between adjacent thresholds, so
    only those few aggregates are replicated for each threshold.
    """
    bucket_cases = [
        when(col("probability") >= pct / 100, pct)
        for pct in sorted(thresholds_pct, reverse=True)
    ]
    is_flagged = col("reached_pct") >= col("threshold_pct")
    true_positives = col("n_caught")
    return (
        _ensure_count_column(predictions)
        .groupBy(coalesce(*bucket_cases).alias("reached_pct"), "is_churned")
        .agg(total("n").alias("n"), total("total_mrr").alias("total_mrr"))
        .withColumn("threshold_pct", explode(lit(list(thresholds_pct))))
        .groupBy("threshold_pct")
        .agg(
            total("n").alias("n_test"),
            total("n", has_churned()).alias("n_test_churned"),
            total("n", is_flagged).alias("n_flagged"),
            total("n", is_flagged & has_churned()).alias("n_caught"),
            total("total_mrr", is_flagged).alias("flagged_mrr"),
        )
        .withColumns(
            {
                "precision_score": safe_ratio(true_positives, col("n_flagged")),
                "recall_score": safe_ratio(true_positives, col("n_test_churned")),
            }
        )
    )


def compute_calibration(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compare mean predicted probability with the observed churn rate in equal-width bins, including empty bins."""
    probability = col("probability")
    in_bin = col("own_band") == col("band")
    n_accounts = total("n", in_bin)
    n_churned = total("n", in_bin & has_churned())
    return (
        _ensure_count_column(predictions)
        .groupBy(
            least(floor(probability * n_bins), lit(n_bins - 1)).alias("own_band"),
            "is_churned",
        )
        .agg(
            total("n").alias("n"), F.sum(probability * col("n")).alias("probabilities")
        )
        .withColumn("band", explode(lit(list(range(n_bins)))))
        .groupBy("band")
        .agg(
            total("n").alias("n_test"),
            n_accounts.alias("n_accounts"),
            n_churned.alias("n_churned"),
            try_divide(total("probabilities", in_bin), n_accounts).alias(
                "mean_probability"
            ),
            try_divide(n_churned, n_accounts).alias("churn_rate"),
        )
    )


def _ensure_count_column(predictions: DataFrame) -> DataFrame:
    return (
        predictions
        if "n" in predictions.columns
        else predictions.withColumn("n", lit(1))
    )
