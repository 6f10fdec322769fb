-- The alerts that stand once all usage has arrived.
-- uses: latest_usage
SELECT u.company_id, u.month, u.active_users, baseline_month, b.active_users AS baseline_users,
    (u.active_users - b.active_users) / b.active_users AS usage_trend_pct
FROM (
    SELECT *, coalesce(lag(month, 2) OVER account, lag(month) OVER account) AS baseline_month
    FROM latest_usage
    WINDOW account AS (PARTITION BY company_id ORDER BY month)
) u
JOIN latest_usage b ON b.company_id = u.company_id AND b.month = baseline_month
WHERE b.active_users > 0 AND 2 * u.active_users <= b.active_users
