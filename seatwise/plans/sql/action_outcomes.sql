-- What the later edits did to the accounts that were active, by the advice given for them.
-- uses: features_final, deciding_edits
SELECT action_quadrant, expansion_flag, count(*) AS n_accounts,
    count(*) FILTER (has_left) AS n_left,
    count(*) FILTER (NOT has_left AND later_mrr > mrr) AS n_grown,
    count(*) FILTER (NOT has_left AND later_mrr < mrr) AS n_shrunk,
    count(*) FILTER (mrr IS NULL OR later_mrr IS NULL) AS n_unknown_revenue,
    coalesce(sum(mrr) FILTER (later_mrr IS NOT NULL), 0)::BIGINT AS starting_mrr,
    coalesce(sum(later_mrr) FILTER (mrr IS NOT NULL), 0)::BIGINT AS current_mrr,
    n_left / n_accounts AS churn_rate, n_grown / nullif(n_accounts - n_unknown_revenue, 0) AS upsell_rate,
    current_mrr / nullif(starting_mrr, 0) AS net_retention
FROM (
    SELECT action_quadrant, expansion_flag, c.mrr, coalesce(e.is_churned = 1, false) AS has_left,
        CASE WHEN has_left THEN 0 WHEN e.company_id IS NULL THEN c.mrr ELSE e.mrr END AS later_mrr
    FROM features_final f
    JOIN companies c ON c.company_id = f.company_id
    LEFT JOIN deciding_edits e ON e.company_id = f.company_id
    WHERE f.is_churned = 0
)
GROUP BY action_quadrant, expansion_flag
