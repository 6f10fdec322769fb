-- The four unrounded dimensions. Constants end in e0 to be doubles rather than decimals.
-- uses: account_features
SELECT *,
    0.65e0 * (least(greatest(seat_utilization, 0), 1) * 100)
        + 0.35e0 * (least(greatest(avg_features_used / 12, 0), 1) * 100) AS product_health,
    0.5e0 * (least(greatest((72 - avg_resolution_hours) / 68, 0), 1) * 100)
        + 0.5e0 * (least(greatest(1 - sla_breach_rate, 0), 1) * 100) AS support_health,
    0.6e0 * (least(greatest((30 - avg_payment_delay) / 30, 0), 1) * 100)
        + 0.4e0 * if(payment_failures > 0, 40, 100) AS billing_health,
    least(greatest(usage_trend_pct + 0.5e0, 0), 1) * 100 AS trend_health
FROM account_features
