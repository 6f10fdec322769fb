-- Every row of the three monthly tables, without its measures.
SELECT 'usage_monthly' AS table_name, company_id, month, loaded_at FROM usage_monthly
UNION ALL SELECT 'support_monthly', company_id, month, loaded_at FROM support_monthly
UNION ALL SELECT 'billing_monthly', company_id, month, loaded_at FROM billing_monthly
