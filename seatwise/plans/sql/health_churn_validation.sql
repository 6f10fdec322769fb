-- Health against churn. The AUC comes from the rank sum of the retained accounts.
-- uses: features_health
SELECT count(*) FILTER (is_churned = 0) AS n_retained,
    count(*) FILTER (is_churned = 1) AS n_churned,
    round_even(avg(tenths) FILTER (is_churned = 0), 0) / 10 AS mean_score_retained,
    round_even(avg(tenths) FILTER (is_churned = 1), 0) / 10 AS mean_score_churned,
    CASE WHEN isfinite(corr(is_churned, tenths))
        THEN round_even(corr(is_churned, tenths) * 1000, 0) / 1000 END AS correlation,
    coalesce(correlation BETWEEN -0.7e0 AND -0.4e0, false) AS in_expected_range,
    (sum(mid_rank) FILTER (is_churned = 0) - n_retained * (n_retained + 1) / 2)
        / nullif(n_retained * n_churned, 0) AS roc_auc
FROM (
    SELECT is_churned, round(health_score * 10) AS tenths,
        (rank() OVER (ORDER BY health_score) + count(*) OVER (ORDER BY health_score)) / 2 AS mid_rank
    FROM features_health
)
