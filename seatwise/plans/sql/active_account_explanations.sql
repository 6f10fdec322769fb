-- Every active account's log-odds term by term, and the active totals of its quadrant.
-- uses: features_final, churn_contributions, churn_coefficients
SELECT company_id, mrr, health_score, seat_utilization, avg_resolution_hours, avg_payment_delay, churn_probability,
    (SELECT b0 FROM churn_coefficients) AS baseline,
    from_utilization AS utilization_contribution, from_resolution AS resolution_contribution,
    from_delay AS delay_contribution,
    CASE greatest(from_utilization, from_resolution, from_delay)
        WHEN from_utilization THEN 'seat_utilization' WHEN from_resolution THEN 'avg_resolution_hours'
        ELSE 'avg_payment_delay' END AS reason,
    action_quadrant,
    count(*) OVER (PARTITION BY action_quadrant) AS quadrant_accounts,
    (sum(mrr) OVER (PARTITION BY action_quadrant))::BIGINT AS quadrant_mrr
FROM features_final JOIN churn_contributions USING (company_id)
WHERE is_churned = 0
