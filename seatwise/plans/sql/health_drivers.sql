-- The mean of each dimension by category, and the weakest of them.
-- uses: features_health
SELECT *,
    CASE least(mean_product, mean_support, mean_billing, mean_trend)
        WHEN mean_product THEN 'product' WHEN mean_support THEN 'support'
        WHEN mean_billing THEN 'billing' ELSE 'trend' END AS weakest
FROM (
    SELECT dimension, group_value, count(*) AS n_companies,
        sum(round(product_health * 100)) / (100 * n_companies) AS mean_product,
        sum(round(support_health * 100)) / (100 * n_companies) AS mean_support,
        sum(round(billing_health * 100)) / (100 * n_companies) AS mean_billing,
        sum(round(trend_health * 100)) / (100 * n_companies) AS mean_trend,
        sum(round(health_score * 10)) / (10 * n_companies) AS mean_score
    FROM features_health UNPIVOT (group_value FOR dimension IN (industry, company_size, region, plan_tier))
    GROUP BY dimension, group_value
)
