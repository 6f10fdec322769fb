-- The health table with each account's probability, expansion score, flag and quadrant.
-- uses: features_health, churn_predictions, expansion_components
SELECT h.*,
    round_even(probability * 1000, 0) / 1000 AS churn_probability,
    expansion_score,
    if(expansion_score >= 65 AND h.is_churned = 0, 'Expansion-Ready', 'Not Ready') AS expansion_flag,
    if(health_score >= 65,
        if(churn_probability >= 0.4e0, 'NURTURE', 'EXPAND'),
        if(churn_probability >= 0.4e0, 'RESCUE', 'MONITOR')) AS action_quadrant
FROM features_health h
JOIN churn_predictions USING (company_id)
JOIN expansion_components USING (company_id)
