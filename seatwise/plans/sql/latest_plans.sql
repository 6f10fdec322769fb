-- The latest version of each account's plan for each month.
SELECT * FROM plan_history
QUALIFY row_number() OVER (PARTITION BY company_id, month ORDER BY loaded_at DESC) = 1
