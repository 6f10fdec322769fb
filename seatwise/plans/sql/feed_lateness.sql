-- Late and restated accounts per feed and month.
-- uses: all_deliveries
SELECT table_name, month, count(*) AS n_accounts,
    count(*) FILTER (first_load >= month + INTERVAL 1 MONTH + INTERVAL 7 DAY) AS n_late,
    count(*) FILTER (n_versions > 1) AS n_restated,
    max(n_versions) AS max_versions,
    (max(last_load)::DATE - (month + INTERVAL 1 MONTH)::DATE)::INT AS max_lag_days
FROM (
    SELECT table_name, month, count(DISTINCT loaded_at) AS n_versions,
        min(loaded_at) AS first_load, max(loaded_at) AS last_load
    FROM all_deliveries
    GROUP BY table_name, month, company_id
)
GROUP BY table_name, month
