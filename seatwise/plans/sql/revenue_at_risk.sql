-- The revenue of At-Risk accounts.
-- uses: features_health
SELECT count(*) AS n_at_risk,
    coalesce(sum(mrr), 0)::BIGINT AS mrr_at_risk,
    12 * mrr_at_risk AS arr_at_risk,
    count(*) FILTER (is_churned = 0) AS n_active_at_risk,
    coalesce(sum(mrr) FILTER (is_churned = 0), 0)::BIGINT AS active_mrr_at_risk,
    12 * active_mrr_at_risk AS active_arr_at_risk
FROM features_health
WHERE health_segment = 'At-Risk'
