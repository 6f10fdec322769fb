-- The 25 largest active accounts of each quadrant, with their weakest dimension.
-- uses: features_final
SELECT action_quadrant,
    (row_number() OVER (PARTITION BY action_quadrant ORDER BY mrr DESC, company_id))::INT AS contact_rank,
    company_id, company_name, mrr, health_score, churn_probability,
    CASE least(product_health, support_health, billing_health, trend_health)
        WHEN product_health THEN 'product' WHEN support_health THEN 'support'
        WHEN billing_health THEN 'billing' ELSE 'trend' END AS reason
FROM features_final
WHERE is_churned = 0
QUALIFY contact_rank <= 25
