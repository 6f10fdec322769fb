-- The latest usage, support and billing of every account and month, side by side.
-- uses: latest_usage, latest_support, latest_billing
SELECT company_id, month, active_users, logins, features_used, key_action_count,
    tickets_raised, avg_resolution_hours, tickets_breached_sla, invoice_amount, payment_delay_days, payment_failed,
    u.loaded_at IS NOT NULL AS has_usage,
    s.loaded_at IS NOT NULL AS has_support,
    b.loaded_at IS NOT NULL AS has_billing
FROM latest_usage u
FULL JOIN latest_support s USING (company_id, month)
FULL JOIN latest_billing b USING (company_id, month)
