-- The figures by which a weekly run is judged.
-- uses: churn_drivers, churn_model_metrics, health_churn_validation, segment_summary, probability_by_segment
WITH gradients AS (
    SELECT check_name, sum(n_companies)::BIGINT AS n_accounts,
        list(figure ORDER BY list_position(['At-Risk', 'Stable', 'Healthy'], health_segment)) AS figures
    FROM (
        SELECT 'churn_gradient' AS check_name, health_segment, n_companies, churn_rate AS figure FROM segment_summary
        UNION ALL SELECT 'probability_gradient', health_segment, n_companies, mean_probability
        FROM probability_by_segment
    )
    GROUP BY check_name
)
SELECT 'sign_' || feature AS check_name,
    (SELECT count(*) FROM companies) - (SELECT n_test FROM churn_model_metrics) AS n_accounts,
    coefficient AS observed, if(feature = 'seat_utilization', coefficient < 0, coefficient > 0) AS passed
FROM churn_drivers
UNION ALL SELECT 'test_auc', n_test, roc_auc, coalesce(roc_auc >= 0.75, false) FROM churn_model_metrics
UNION ALL SELECT 'health_correlation', n_retained + n_churned, correlation, in_expected_range
FROM health_churn_validation
UNION ALL SELECT check_name, n_accounts,
    CASE WHEN len(figures) = 3 THEN round(least(figures[1] - figures[2], figures[2] - figures[3]), 3) END AS fall,
    coalesce(fall > 0, false)
FROM gradients
