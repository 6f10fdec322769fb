-- Every month of every account's life.
SELECT company_id, month, date_diff('month', signup_date, month)::INT AS months_since_signup,
    coalesce(is_churned = 1 AND month = churn_month, false) AS is_churn_month
FROM (
    SELECT *, unnest(generate_series(
        signup_date,
        if(is_churned = 1 AND churn_month < DATE '2025-01-01', churn_month, DATE '2025-01-01'),
        INTERVAL 1 MONTH))::DATE AS month
    FROM companies
)
