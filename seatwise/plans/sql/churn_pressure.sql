-- The rule-based risk of each account-month from the third month on.
-- uses: latest_usage, latest_support, latest_billing
SELECT *, 0.05e0 * (1 - engagement) + 0.02e0 * (slow_support + late_payment + problem_account) AS pressure
FROM (
    SELECT company_id, month,
        if(seats_licensed > 0 AND active_users > 0, least(active_users / seats_licensed, 1), 0) AS engagement,
        if(avg_resolution_hours > 48, 1, 0) AS slow_support,
        if(payment_delay_days > 15, 1, 0) AS late_payment,
        if(company_id IN (SELECT company_id FROM latest_billing WHERE payment_failed = 1), 1, 0) AS problem_account
    FROM latest_usage
    JOIN companies USING (company_id)
    LEFT JOIN latest_support USING (company_id, month)
    LEFT JOIN latest_billing USING (company_id, month)
    WHERE month >= signup_date + INTERVAL 2 MONTH
)
