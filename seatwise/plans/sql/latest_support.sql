-- The latest version of each account's support figures for each month.
SELECT * FROM support_monthly
QUALIFY row_number() OVER (PARTITION BY company_id, month ORDER BY loaded_at DESC) = 1
