-- The fifty best upsell targets.
-- uses: features_final
SELECT (row_number() OVER (ORDER BY expansion_score DESC, mrr DESC, company_id))::INT AS target_rank,
    company_id, company_name, plan_tier, mrr, 12 * mrr AS arr, seat_utilization, expansion_score, action_quadrant
FROM features_final
WHERE expansion_flag = 'Expansion-Ready'
QUALIFY target_rank <= 50
