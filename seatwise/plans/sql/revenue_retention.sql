-- What became of the revenue of twelve months before.
-- uses: account_revenue
SELECT month, count(was) AS n_accounts, count(*) FILTER (revenue > 0) AS n_retained,
    coalesce(sum(was), 0)::BIGINT AS starting_mrr,
    coalesce(sum(revenue), 0)::BIGINT AS current_mrr,
    sum(least(was, coalesce(revenue, 0))) / sum(was) AS gross_retention,
    current_mrr / sum(was) AS net_retention
FROM (SELECT unnest(generate_series(DATE '2024-02-01', DATE '2025-01-01', INTERVAL 1 MONTH))::DATE AS month)
LEFT JOIN (
    SELECT company_id, (month + INTERVAL 12 MONTH)::DATE AS month, revenue AS was
    FROM account_revenue
    WHERE revenue > 0
) USING (month)
LEFT JOIN account_revenue USING (company_id, month)
GROUP BY month
