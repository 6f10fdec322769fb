-- Each dimension among leavers in their last seven months, beside the active accounts of the same months.
-- uses: monthly_dimensions
WITH points AS (
    SELECT company_id, month, is_churned, churn_month, dimension, round_even(value * 100, 0) / 100 AS value
    FROM (
        UNPIVOT monthly_dimensions
        ON product_health AS product, support_health AS support, billing_health AS billing, trend_health AS trend
        INTO NAME dimension VALUE value
    ) JOIN companies USING (company_id)
), stayers AS (
    SELECT month, dimension, avg(value) AS usual FROM points WHERE is_churned = 0 GROUP BY month, dimension
)
SELECT date_diff('month', month, churn_month)::INT AS months_before_leaving, dimension, count(*) AS n_leavers,
    avg(value) AS leaver_mean, avg(usual) AS stayer_mean, avg(value - usual) AS gap
FROM points JOIN stayers USING (month, dimension)
WHERE is_churned = 1 AND churn_month <= DATE '2025-01-01' AND months_before_leaving <= 6
GROUP BY months_before_leaving, dimension
