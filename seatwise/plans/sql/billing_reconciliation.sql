-- The account-months whose invoice differs from the agreed revenue.
-- uses: account_month_spine, latest_billing, latest_plans
SELECT m.company_id, m.month,
    if(m.months_since_signup IS NULL, 0, p.mrr) AS due_amount,
    m.invoice_amount,
    coalesce(m.invoice_amount, 0) - due_amount AS difference,
    CASE WHEN m.company_id NOT IN (SELECT company_id FROM companies) THEN 'unknown_account'
        WHEN m.months_since_signup IS NULL THEN 'outside_lifetime'
        WHEN due_amount IS NULL THEN 'no_plan'
        WHEN m.invoice_amount IS NULL THEN 'not_invoiced'
        WHEN difference < 0 THEN 'under_billed' ELSE 'over_billed' END AS finding
FROM (FROM account_month_spine FULL JOIN latest_billing USING (company_id, month)) m
ASOF LEFT JOIN (FROM latest_plans WHERE mrr IS NOT NULL) p ON m.company_id = p.company_id AND m.month >= p.month
WHERE difference IS DISTINCT FROM 0
