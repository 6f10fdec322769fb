-- The latest version of each account's invoice for each month.
SELECT * FROM billing_monthly
QUALIFY row_number() OVER (PARTITION BY company_id, month ORDER BY loaded_at DESC) = 1
