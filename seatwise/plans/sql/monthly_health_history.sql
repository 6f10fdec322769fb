-- Each account's score and segment in every month of its life.
-- uses: monthly_dimensions
SELECT company_id, month,
    round_even((0.40e0 * product_health + 0.25e0 * support_health
        + 0.20e0 * billing_health + 0.15e0 * trend_health) * 10, 0) / 10 AS health_score,
    CASE WHEN health_score < 40 THEN 'At-Risk' WHEN health_score < 70 THEN 'Stable' ELSE 'Healthy' END
        AS health_segment
FROM monthly_dimensions
