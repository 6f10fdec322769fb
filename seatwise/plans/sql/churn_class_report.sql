-- Precision, recall and F1 per class, with accuracy and two averages.
-- uses: churn_model_metrics
WITH classes AS (
    SELECT report_row, coalesce(hits / nullif(predicted, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, support
    FROM (
        SELECT '0' AS report_row, tn AS hits, tn + fn AS predicted, tn + fp AS support FROM churn_model_metrics
        UNION ALL SELECT '1', tp, tp + fp, tp + fn FROM churn_model_metrics
    )
), report AS (
    FROM classes
    UNION ALL SELECT 'accuracy', NULL, NULL, (tn + tp) / n_test, n_test FROM churn_model_metrics
    UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support) FROM classes
    UNION ALL SELECT 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
        sum(f * support) / sum(support), sum(support) FROM classes
)
SELECT report_row,
    round_even(p * 1000, 0) / 1000 AS precision_score,
    round_even(r * 1000, 0) / 1000 AS recall_score,
    round_even(f * 1000, 0) / 1000 AS f1_score,
    support::BIGINT AS support
FROM report
