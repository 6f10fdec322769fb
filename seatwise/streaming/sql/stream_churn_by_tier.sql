-- Each tier's figures once all edits have arrived.
-- uses: upsert_companies
SELECT plan_tier, count(*) AS n_companies, sum(is_churned)::BIGINT AS n_churned,
    round_even(n_churned / n_companies * 1000, 0) / 1000 AS churn_rate,
    coalesce(sum(mrr) FILTER (is_churned = 0), 0)::BIGINT AS active_mrr
FROM upsert_companies
WHERE plan_tier IS NOT NULL
GROUP BY plan_tier
