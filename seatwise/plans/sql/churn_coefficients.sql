-- The churn model's minimum, found by plain gradient descent on the objective with C = 0.5.
-- uses: standardized_features, stratified_split, class_weights
WITH RECURSIVE training AS MATERIALIZED (
    SELECT f.is_churned AS y, weight, z_seat_utilization AS x1, z_avg_resolution_hours AS x2,
        z_avg_payment_delay AS x3
    FROM standardized_features f
    JOIN stratified_split s USING (company_id)
    JOIN class_weights w ON w.is_churned = f.is_churned
    WHERE NOT is_test
), descent (step, b0, b1, b2, b3) AS (
    SELECT 0, 0e0, 0e0, 0e0, 0e0
    UNION ALL
    SELECT step + 1,
        b0 - 2 * avg(miss),
        b1 - 2 * (sum(miss * x1) + b1 / 0.5e0) / count(*),
        b2 - 2 * (sum(miss * x2) + b2 / 0.5e0) / count(*),
        b3 - 2 * (sum(miss * x3) + b3 / 0.5e0) / count(*)
    FROM (
        SELECT *, weight * (1 / (1 + exp(-(b0 + b1 * x1 + b2 * x2 + b3 * x3))) - y) AS miss
        FROM training JOIN descent ON step < 500
    )
    GROUP BY step, b0, b1, b2, b3
)
SELECT b0, b1, b2, b3 FROM descent WHERE step = 500
