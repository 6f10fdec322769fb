-- The correlation of every two features.
-- uses: features_health
WITH cells AS (
    SELECT company_id, feature, x
    FROM (SELECT * REPLACE (payment_failures::DOUBLE AS payment_failures) FROM features_health)
    UNPIVOT (x FOR feature IN (seat_utilization, avg_features_used, avg_resolution_hours, sla_breach_rate,
        avg_payment_delay, payment_failures, usage_trend_pct))
)
SELECT a.feature AS feature_a, b.feature AS feature_b,
    CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation,
    count(*) AS n_accounts
FROM cells a JOIN cells b ON a.company_id = b.company_id AND a.feature < b.feature
GROUP BY feature_a, feature_b
