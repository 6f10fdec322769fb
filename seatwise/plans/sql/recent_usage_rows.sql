-- Each id's three latest months of usage.
-- uses: latest_usage
SELECT company_id, month,
    (row_number() OVER (PARTITION BY company_id ORDER BY month DESC))::INT AS recency,
    active_users, logins, features_used, key_action_count
FROM latest_usage
QUALIFY recency <= 3
