-- The churn label that the cancellations imply.
-- uses: deciding_notices
SELECT company_id, (end_month IS NOT NULL)::INT AS is_churned, end_month AS churn_month, notice_id, reason,
    c.is_churned <> (end_month IS NOT NULL)::INT OR c.churn_month IS DISTINCT FROM end_month AS label_changed
FROM companies c LEFT JOIN deciding_notices USING (company_id)
