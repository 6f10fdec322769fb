-- Accounts, revenue and churn per health segment.
-- uses: features_health
SELECT health_segment,
    (row_number() OVER (ORDER BY n_companies DESC, health_segment))::INT AS size_rank,
    n_companies, n_churned, total_mrr,
    round_even(rate * 1000, 0) / 1000 AS churn_rate,
    rate / nullif(max(rate) FILTER (health_segment = 'Healthy') OVER (), 0) AS churn_lift
FROM (
    SELECT health_segment, count(*) AS n_companies, sum(is_churned)::BIGINT AS n_churned,
        sum(mrr)::BIGINT AS total_mrr, n_churned / n_companies AS rate
    FROM features_health
    GROUP BY health_segment
)
