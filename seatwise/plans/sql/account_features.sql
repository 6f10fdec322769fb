-- Every account's seven unrounded features, with 0 for whatever is missing.
-- uses: usage_features, support_features, billing_features
SELECT company_id,
    coalesce(CASE WHEN seats_licensed > 0 THEN avg_active_users / seats_licensed END, 0) AS seat_utilization,
    coalesce(avg_features_used, 0) AS avg_features_used,
    coalesce(avg_resolution_hours, 0) AS avg_resolution_hours,
    coalesce(sla_breach_rate, 0) AS sla_breach_rate,
    coalesce(avg_payment_delay, 0) AS avg_payment_delay,
    coalesce(payment_failures, 0) AS payment_failures,
    coalesce(usage_trend_pct, 0) AS usage_trend_pct
FROM companies
LEFT JOIN usage_features USING (company_id)
LEFT JOIN support_features USING (company_id)
LEFT JOIN billing_features USING (company_id)
