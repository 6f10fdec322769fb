-- The hundred riskiest active accounts, each with its largest contribution.
-- uses: features_final, churn_contributions
SELECT (row_number() OVER (ORDER BY churn_probability DESC, company_id))::INT AS risk_rank,
    company_id, mrr, churn_probability,
    CASE greatest(from_utilization, from_resolution, from_delay)
        WHEN from_utilization THEN 'seat_utilization' WHEN from_resolution THEN 'avg_resolution_hours'
        ELSE 'avg_payment_delay' END AS reason,
    greatest(from_utilization, from_resolution, from_delay) AS contribution
FROM features_final JOIN churn_contributions USING (company_id)
WHERE is_churned = 0
QUALIFY risk_rank <= 100
