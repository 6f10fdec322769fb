-- Each account's first cancellation for a month in which it was free to leave.
SELECT company_id, month AS end_month, notice_id, reason
FROM cancellations JOIN companies USING (company_id)
WHERE month >= signup_date + INTERVAL 2 MONTH
QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY month, notice_id) = 1
