-- What each feature adds to an account's log-odds of churning.
-- uses: churn_coefficients, standardized_features
SELECT company_id,
    (SELECT b1 FROM churn_coefficients) * z_seat_utilization AS from_utilization,
    (SELECT b2 FROM churn_coefficients) * z_avg_resolution_hours AS from_resolution,
    (SELECT b3 FROM churn_coefficients) * z_avg_payment_delay AS from_delay
FROM standardized_features
