-- The rows that break each rule.
WITH accounts AS (
    SELECT company_id, seats_licensed, signup_date, if(is_churned = 1, churn_month, NULL) AS left_in, true AS known
    FROM companies
), feed_rows AS (
    SELECT 'usage_monthly' AS table_name, company_id, month, active_users, NULL AS too_many_breaches,
        [active_users, logins, features_used, key_action_count]::DOUBLE[] AS measures FROM usage_monthly
    UNION ALL SELECT 'support_monthly', company_id, month, NULL, tickets_breached_sla > tickets_raised,
        [tickets_raised, avg_resolution_hours, tickets_breached_sla] FROM support_monthly
    UNION ALL SELECT 'billing_monthly', company_id, month, NULL, NULL,
        [invoice_amount, payment_delay_days, payment_failed] FROM billing_monthly
), counts AS (
    SELECT table_name, count(month) AS n_rows,
        count(*) - count(DISTINCT (company_id, month)) AS extra_rows,
        count(month) FILTER (known IS NULL) AS unknown_account,
        count(*) FILTER (list_count(measures) < len(measures)) AS null_measure,
        count(*) FILTER (list_min(measures) < 0) AS negative_measure,
        count(*) FILTER (month < signup_date OR month > left_in) AS outside_lifetime,
        if(table_name = 'usage_monthly', count(*) FILTER (active_users > seats_licensed), NULL)
            AS users_above_seats,
        if(table_name = 'support_monthly', count(*) FILTER (too_many_breaches), NULL) AS breaches_above_tickets
    FROM (VALUES ('usage_monthly'), ('support_monthly'), ('billing_monthly')) feeds (table_name)
    LEFT JOIN feed_rows USING (table_name)
    LEFT JOIN accounts USING (company_id)
    GROUP BY table_name
    UNION ALL BY NAME
    SELECT 'companies' AS table_name, count(*) AS n_rows,
        count(*) FILTER (seats_licensed IS NULL OR seats_licensed < 1) AS no_seats,
        count(*) FILTER (mrr IS NULL) AS null_mrr,
        count(*) FILTER (if(is_churned = 1, churn_month IS NULL, churn_month IS NOT NULL)) AS label_mismatch,
        count(*) FILTER (churn_month < signup_date + INTERVAL 2 MONTH) AS early_churn
    FROM companies
)
SELECT table_name, rule_name, n_rows, n_bad
FROM counts UNPIVOT (n_bad FOR rule_name IN (COLUMNS(* EXCLUDE (table_name, n_rows))))
