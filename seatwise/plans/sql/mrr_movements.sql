-- The monthly bridge from opening to closing revenue.
-- uses: account_revenue
WITH changes AS (
    SELECT month, coalesce(earlier.revenue, 0) AS was, coalesce(account_revenue.revenue, 0) AS now
    FROM account_revenue
    FULL JOIN (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM account_revenue) earlier
        USING (company_id, month)
)
SELECT month,
    coalesce(sum(was), 0)::BIGINT AS opening_mrr,
    coalesce(sum(now) FILTER (was = 0), 0)::BIGINT AS new_mrr,
    coalesce(sum(now - was) FILTER (now > was AND was > 0), 0)::BIGINT AS expansion_mrr,
    coalesce(sum(was - now) FILTER (now < was AND now > 0), 0)::BIGINT AS contraction_mrr,
    coalesce(sum(was) FILTER (now = 0), 0)::BIGINT AS churned_mrr,
    coalesce(sum(now), 0)::BIGINT AS closing_mrr
FROM (SELECT unnest(generate_series(DATE '2023-02-01', DATE '2025-01-01', INTERVAL 1 MONTH))::DATE AS month)
LEFT JOIN changes USING (month)
GROUP BY month
