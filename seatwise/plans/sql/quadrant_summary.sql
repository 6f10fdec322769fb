-- Accounts, revenue and churn per action quadrant.
-- uses: features_final
SELECT action_quadrant, count(company_id) AS n_companies, coalesce(sum(mrr), 0)::BIGINT AS total_mrr,
    round_even(avg(is_churned::DOUBLE) * 100, 0) / 100 AS churn_rate
FROM (VALUES ('EXPAND'), ('NURTURE'), ('MONITOR'), ('RESCUE')) quadrants (action_quadrant)
LEFT JOIN features_final USING (action_quadrant)
GROUP BY action_quadrant
