-- The accounts and revenue that each signup month has left at every age.
-- uses: account_month_spine
WITH alive AS (
    SELECT signup_date, months_since_signup, count(*) AS n_active,
        count(*) FILTER (is_churn_month) AS n_leaving, sum(mrr) AS active_mrr
    FROM account_month_spine JOIN companies USING (company_id)
    GROUP BY signup_date, months_since_signup
), ages AS (
    SELECT signup_date, n_active AS cohort_size,
        unnest(generate_series(0, date_diff('month', signup_date, DATE '2025-01-01')))::INT AS months_since_signup
    FROM alive
    WHERE alive.months_since_signup = 0
)
SELECT signup_date, months_since_signup, cohort_size,
    coalesce(n_active, 0) AS n_active,
    coalesce(n_leaving, 0) AS n_leaving,
    coalesce(active_mrr, 0)::BIGINT AS active_mrr,
    coalesce(n_active, 0) / cohort_size AS retention
FROM ages LEFT JOIN alive USING (signup_date, months_since_signup)
