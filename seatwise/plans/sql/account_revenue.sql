-- Each account's revenue in each month of its life: the latest positive invoice so far.
-- uses: account_month_spine, latest_billing
SELECT s.company_id, s.month, coalesce(b.invoice_amount, 0) AS revenue
FROM account_month_spine s
ASOF LEFT JOIN (FROM latest_billing WHERE invoice_amount > 0) b ON s.company_id = b.company_id AND s.month >= b.month
