-- The accounts with the churn label and month of their latest edit.
-- uses: deciding_edits
SELECT c.* REPLACE (
        if(e.company_id IS NULL, c.is_churned, e.is_churned) AS is_churned,
        if(e.company_id IS NULL, c.churn_month, e.churn_month) AS churn_month),
    e.company_id IS NOT NULL AS matched
FROM companies c LEFT JOIN deciding_edits e ON e.company_id = c.company_id
