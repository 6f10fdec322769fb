-- The latest version of each account's usage for each month.
SELECT * FROM usage_monthly
QUALIFY row_number() OVER (PARTITION BY company_id, month ORDER BY loaded_at DESC) = 1
