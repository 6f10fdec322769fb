-- Every account's probability and predicted label.
-- uses: churn_coefficients, churn_contributions, stratified_split
SELECT company_id, is_churned, is_test, 1 / (1 + exp(-log_odds)) AS probability,
    (probability > 0.5)::INT AS prediction
FROM (
    SELECT company_id,
        (SELECT b0 FROM churn_coefficients) + from_utilization + from_resolution + from_delay AS log_odds
    FROM churn_contributions
) JOIN stratified_split USING (company_id)
