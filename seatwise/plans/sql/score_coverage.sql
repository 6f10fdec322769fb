-- The usable months among the three latest of each feed, for every active account.
-- uses: latest_usage, latest_support, latest_billing
WITH recent AS (
    FROM (
        SELECT 'usage' AS feed, company_id, month, active_users + features_used IS NOT NULL AS usable FROM latest_usage
        UNION ALL SELECT 'support', company_id, month,
            tickets_raised = 0 OR tickets_raised > 0 AND avg_resolution_hours + tickets_breached_sla IS NOT NULL
        FROM latest_support
        UNION ALL SELECT 'billing', company_id, month, payment_delay_days + payment_failed IS NOT NULL
        FROM latest_billing
    )
    QUALIFY row_number() OVER (PARTITION BY feed, company_id ORDER BY month DESC) <= 3
)
SELECT company_id,
    coalesce(max(taken) FILTER (feed = 'usage'), 0) AS usage_months,
    coalesce(max(taken) FILTER (feed = 'support'), 0) AS support_months,
    coalesce(max(taken) FILTER (feed = 'billing'), 0) AS billing_months,
    max(behind) FILTER (feed = 'usage') AS usage_months_behind,
    max(behind) FILTER (feed = 'support') AS support_months_behind,
    max(behind) FILTER (feed = 'billing') AS billing_months_behind,
    CASE WHEN count(taken) < 3 THEN 'blind' WHEN max(behind) >= 3 THEN 'stale'
        WHEN min(taken) < 3 THEN 'thin' ELSE 'full' END AS verdict
FROM companies LEFT JOIN (
    SELECT company_id, feed, count(*)::INT AS taken,
        greatest(date_diff('month', max(month), DATE '2025-01-01'), 0)::INT AS behind
    FROM recent
    WHERE usable
    GROUP BY company_id, feed
) USING (company_id)
WHERE is_churned = 0
GROUP BY company_id
