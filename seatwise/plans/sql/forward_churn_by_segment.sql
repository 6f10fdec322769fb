-- Churn within three months, by month and segment.
-- uses: monthly_health_history, account_month_spine
SELECT month, health_segment, count(*) AS n_accounts, count(*) FILTER (leaves) AS n_churned,
    n_churned / n_accounts AS churn_rate, coalesce(sum(mrr) FILTER (leaves), 0)::BIGINT AS churned_mrr
FROM (
    SELECT *, is_churned = 1 AND date_diff('month', month, churn_month) BETWEEN 1 AND 3 AS leaves
    FROM monthly_health_history
    JOIN account_month_spine USING (company_id, month)
    JOIN companies USING (company_id)
    WHERE month <= DATE '2024-10-01' AND NOT is_churn_month
)
GROUP BY month, health_segment
