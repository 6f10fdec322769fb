-- Each active account's move from December 2024 to January 2025, by dimension.
-- uses: monthly_dimensions, monthly_health_history
WITH scored AS (
    FROM monthly_dimensions JOIN monthly_health_history USING (company_id, month)
)
SELECT company_id, was.health_score AS previous_score, now.health_score,
    (round(now.health_score * 10) - round(was.health_score * 10)) / 10 AS score_change,
    round_even((now.product_health - was.product_health) * 0.40e0 * 100, 0) / 100 + 0e0 AS product_points,
    round_even((now.support_health - was.support_health) * 0.25e0 * 100, 0) / 100 + 0e0 AS support_points,
    round_even((now.billing_health - was.billing_health) * 0.20e0 * 100, 0) / 100 + 0e0 AS billing_points,
    round_even((now.trend_health - was.trend_health) * 0.15e0 * 100, 0) / 100 + 0e0 AS trend_points,
    CASE greatest(abs(product_points), abs(support_points), abs(billing_points), abs(trend_points))
        WHEN 0 THEN NULL WHEN abs(product_points) THEN 'product' WHEN abs(support_points) THEN 'support'
        WHEN abs(billing_points) THEN 'billing' ELSE 'trend' END AS main_cause
FROM companies JOIN scored was USING (company_id) JOIN scored now USING (company_id)
WHERE is_churned = 0 AND was.month = DATE '2024-12-01' AND now.month = DATE '2025-01-01'
