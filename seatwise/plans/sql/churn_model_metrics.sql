-- The model on its test accounts. The AUC comes from the rank sum of the churned ones.
-- uses: churn_predictions
SELECT count(*) AS n_test,
    count(*) FILTER (is_churned = 1) AS n_test_churned,
    count(*) FILTER (is_churned = 0 AND prediction = 0) AS tn,
    count(*) FILTER (is_churned = 0 AND prediction = 1) AS fp,
    count(*) FILTER (is_churned = 1 AND prediction = 0) AS fn,
    count(*) FILTER (is_churned = 1 AND prediction = 1) AS tp,
    round_even((tn + tp) / n_test * 1000, 0) / 1000 AS accuracy,
    round_even((sum(mid_rank * is_churned) - n_test_churned * (n_test_churned + 1) / 2)
        / nullif(n_test_churned * (tn + fp), 0) * 1000, 0) / 1000 AS roc_auc,
    coalesce(roc_auc >= 0.75, false) AS meets_target
FROM (
    SELECT *, (rank() OVER (ORDER BY probability) + count(*) OVER (ORDER BY probability)) / 2 AS mid_rank
    FROM churn_predictions
    WHERE is_test
)
