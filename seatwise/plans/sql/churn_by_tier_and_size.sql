-- Churn per plan tier and per company size.
SELECT dimension, group_value, count(*) AS n_companies, sum(is_churned)::BIGINT AS n_churned,
    round_even(n_churned / n_companies * 1000, 0) / 1000 AS churn_rate
FROM companies UNPIVOT (group_value FOR dimension IN (plan_tier, company_size))
GROUP BY dimension, group_value
