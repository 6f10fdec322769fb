-- The At-Risk months before each account's churn month.
-- uses: monthly_health_history, account_month_spine
WITH leavers AS (
    SELECT company_id, month AS churn_month FROM account_month_spine WHERE is_churn_month
), beforehand AS (
    SELECT company_id, month, health_score, health_segment = 'At-Risk' AS at_risk,
        bool_and(at_risk) OVER (PARTITION BY company_id ORDER BY month DESC) AS at_risk_to_the_end
    FROM monthly_health_history JOIN leavers USING (company_id)
    WHERE month < churn_month
)
SELECT company_id, churn_month,
    arg_max(health_score, month) AS last_score,
    min(month) FILTER (at_risk) AS first_at_risk_month,
    (count(*) FILTER (at_risk))::INT AS n_at_risk_months,
    (count(*) FILTER (at_risk_to_the_end))::INT AS lead_months
FROM leavers LEFT JOIN beforehand USING (company_id)
GROUP BY company_id, churn_month
