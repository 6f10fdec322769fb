-- Runs of months that a feed lacks. Within a run, age minus row number is constant.
-- uses: account_month_spine, all_deliveries
SELECT table_name, company_id, min(month) AS gap_start, max(month) AS gap_end, count(*)::INT AS n_months
FROM (
    SELECT *, months_since_signup - row_number() OVER (PARTITION BY table_name, company_id ORDER BY month) AS run
    FROM (
        SELECT *, unnest(['usage_monthly', 'support_monthly', 'billing_monthly']) AS table_name
        FROM account_month_spine
    ) ANTI JOIN all_deliveries USING (table_name, company_id, month)
)
GROUP BY table_name, company_id, run
