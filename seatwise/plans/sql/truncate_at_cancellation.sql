-- Usage through the month of the first valid cancellation.
-- uses: latest_usage, deciding_notices
SELECT company_id, month, active_users, logins, features_used, key_action_count, end_month
FROM latest_usage JOIN companies USING (company_id) LEFT JOIN deciding_notices USING (company_id)
WHERE end_month IS NULL OR month <= end_month
