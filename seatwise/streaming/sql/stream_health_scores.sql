-- The scores of accounts with monthly rows once all rows have arrived.
-- uses: features_health, all_deliveries
SELECT company_id, latest_month, product_health, support_health, billing_health, trend_health,
    health_score, health_segment
FROM features_health
JOIN (SELECT company_id, max(month) AS latest_month FROM all_deliveries GROUP BY company_id) USING (company_id)
