-- Moves between segments from each month to the next.
-- uses: monthly_health_history
SELECT h.month, h.health_segment AS from_segment, coalesce(later.health_segment, 'Churned') AS to_state,
    count(*) AS n_accounts, coalesce(sum(mrr), 0)::BIGINT AS total_mrr
FROM monthly_health_history h
JOIN companies USING (company_id)
LEFT JOIN monthly_health_history later
    ON later.company_id = h.company_id AND later.month = h.month + INTERVAL 1 MONTH
WHERE h.month < DATE '2025-01-01'
GROUP BY h.month, from_segment, to_state
