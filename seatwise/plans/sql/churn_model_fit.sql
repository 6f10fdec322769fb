-- The model's terms with their scaling.
-- uses: churn_coefficients, features_health
SELECT term, coefficient, feature_mean, feature_std
FROM (
    SELECT unnest(['intercept', 'seat_utilization', 'avg_resolution_hours', 'avg_payment_delay']) AS term,
        unnest([b0, b1, b2, b3]) AS coefficient
    FROM churn_coefficients
) LEFT JOIN (
    SELECT term, avg(x) AS feature_mean, stddev_pop(x) AS feature_std
    FROM features_health UNPIVOT (x FOR term IN (seat_utilization, avg_resolution_hours, avg_payment_delay))
    GROUP BY term
) USING (term)
