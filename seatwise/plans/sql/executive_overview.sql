-- The headline figures.
-- uses: features_final
SELECT count(*) AS n_accounts,
    sum(round(health_score * 10)) / (10 * n_accounts) AS mean_health,
    avg(is_churned::DOUBLE) AS churn_rate,
    count(*) FILTER (health_segment = 'At-Risk') AS n_at_risk,
    coalesce(12 * sum(mrr) FILTER (health_segment = 'At-Risk'), 0)::BIGINT AS at_risk_arr,
    count(*) FILTER (expansion_flag = 'Expansion-Ready') AS n_expansion_ready,
    coalesce(12 * sum(mrr) FILTER (expansion_flag = 'Expansion-Ready'), 0)::BIGINT AS expansion_arr
FROM features_final
