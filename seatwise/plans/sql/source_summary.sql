-- Table sizes, overall churn, mean revenue and the first account.
SELECT count(*) AS n_companies,
    (SELECT count(*) FROM usage_monthly) AS usage_rows,
    (SELECT count(*) FROM support_monthly) AS support_rows,
    (SELECT count(*) FROM billing_monthly) AS billing_rows,
    avg(is_churned::DOUBLE) AS churn_rate,
    avg(mrr::DOUBLE) AS avg_mrr,
    printf('%.1f%%', round_even(1000 * sum(is_churned) / count(*), 0) / 10) AS churn_rate_text,
    format('Rs.{:,}', round_even(avg_mrr, 0)::BIGINT) AS avg_mrr_text,
    min(company_id) AS first_company_id,
    first(company_name ORDER BY company_id) AS first_company_name
FROM companies
