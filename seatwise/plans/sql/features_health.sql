-- The stored health table. Adding 0e0 turns a rounded -0.0 into 0.0.
-- uses: health_dimensions
SELECT company_id, company_name, industry, company_size, region, plan_tier,
    coalesce(seats_licensed, 0) AS seats_licensed,
    coalesce(mrr, 0) AS mrr,
    signup_date,
    round_even(d.seat_utilization * 100, 0) / 100 + 0e0 AS seat_utilization,
    round_even(d.avg_features_used * 100, 0) / 100 + 0e0 AS avg_features_used,
    round_even(d.avg_resolution_hours * 100, 0) / 100 + 0e0 AS avg_resolution_hours,
    round_even(d.sla_breach_rate * 100, 0) / 100 + 0e0 AS sla_breach_rate,
    round_even(d.avg_payment_delay * 100, 0) / 100 + 0e0 AS avg_payment_delay,
    payment_failures,
    round_even(d.usage_trend_pct * 100, 0) / 100 + 0e0 AS usage_trend_pct,
    round_even(d.product_health * 100, 0) / 100 AS product_health,
    round_even(d.support_health * 100, 0) / 100 AS support_health,
    round_even(d.billing_health * 100, 0) / 100 AS billing_health,
    round_even(d.trend_health * 100, 0) / 100 AS trend_health,
    round_even((0.40e0 * d.product_health + 0.25e0 * d.support_health
        + 0.20e0 * d.billing_health + 0.15e0 * d.trend_health) * 10, 0) / 10 AS health_score,
    CASE WHEN health_score < 40 THEN 'At-Risk' WHEN health_score < 70 THEN 'Stable' ELSE 'Healthy' END
        AS health_segment,
    is_churned, churn_month
FROM companies JOIN health_dimensions d USING (company_id)
