-- The five components of the expansion score, and the score.
-- uses: features_health, churn_predictions
SELECT company_id,
    least(greatest((seat_utilization - 0.5e0) / 0.5e0, 0), 1) AS util_component,
    least(greatest(health_score / 100, 0), 1) AS health_component,
    least(greatest((usage_trend_pct + 0.2e0) / 0.4e0, 0), 1) AS trend_component,
    if(payment_failures = 0, least(greatest((30 - avg_payment_delay) / 30, 0), 1), 0.3e0) AS billing_component,
    1 - round_even(probability * 1000, 0) / 1000 AS lowrisk_component,
    round_even((0.30e0 * util_component + 0.25e0 * health_component + 0.20e0 * trend_component
        + 0.10e0 * billing_component + 0.15e0 * lowrisk_component) * 100 * 10, 0) / 10 AS expansion_score
FROM features_health JOIN churn_predictions USING (company_id)
