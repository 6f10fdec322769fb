-- Each id's recent mean usage and trend.
-- uses: recent_usage_rows
SELECT company_id,
    count(*)::INT AS n_months,
    avg(active_users::DOUBLE) AS avg_active_users,
    avg(logins::DOUBLE) AS avg_logins,
    avg(features_used::DOUBLE) AS avg_features_used,
    avg(key_action_count::DOUBLE) AS avg_key_actions,
    first(active_users ORDER BY month) AS first_active_users,
    last(active_users ORDER BY month) AS last_active_users,
    coalesce((last_active_users - first_active_users) / nullif(first_active_users, 0), 0) + 0e0 AS usage_trend_pct
FROM recent_usage_rows
GROUP BY company_id
