-- The accepted lines of account files, typed.
-- uses: csv_verdicts
SELECT file_name, line_no,
    field['company_id'] AS company_id,
    field['company_name'] AS company_name,
    field['industry'] AS industry,
    field['company_size'] AS company_size,
    field['region'] AS region,
    field['plan_tier'] AS plan_tier,
    field['seats_licensed']::BIGINT AS seats_licensed,
    field['mrr']::BIGINT AS mrr,
    field['signup_date']::DATE AS signup_date,
    field['is_churned']::INT AS is_churned,
    field['churn_month']::DATE AS churn_month
FROM csv_verdicts
WHERE reason IS NULL AND feed = 'companies'
