-- What each cut-off flags and catches among the test accounts.
-- uses: churn_predictions
SELECT threshold_pct::INT AS threshold_pct,
    count(*) AS n_test,
    count(*) FILTER (is_churned = 1) AS n_test_churned,
    count(*) FILTER (probability >= threshold_pct / 100) AS n_flagged,
    count(*) FILTER (probability >= threshold_pct / 100 AND is_churned = 1) AS n_caught,
    coalesce(sum(mrr) FILTER (probability >= threshold_pct / 100), 0)::BIGINT AS flagged_mrr,
    coalesce(n_caught / nullif(n_flagged, 0), 0) AS precision_score,
    coalesce(n_caught / nullif(n_test_churned, 0), 0) AS recall_score
FROM (
    SELECT p.*, mrr, unnest(range(5, 100, 5)) AS threshold_pct
    FROM churn_predictions p JOIN companies USING (company_id)
    WHERE is_test
)
GROUP BY threshold_pct
