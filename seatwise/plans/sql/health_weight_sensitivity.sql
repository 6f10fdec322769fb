-- The segments under four sets of weights.
-- uses: health_dimensions, features_health
WITH scenarios AS (
    SELECT *, unnest(['base', 'equal', 'product_led', 'no_trend']) AS scenario,
        unnest([[0.40, 0.25, 0.20, 0.15], [0.25, 0.25, 0.25, 0.25],
            [0.55, 0.15, 0.15, 0.15], [0.45, 0.30, 0.25, 0]]::DOUBLE[][]) AS w
    FROM health_dimensions
), rescored AS (
    SELECT company_id, scenario,
        round_even((w[1] * product_health + w[2] * support_health
            + w[3] * billing_health + w[4] * trend_health) * 10, 0) / 10 AS score,
        CASE WHEN score < 40 THEN 'At-Risk' WHEN score < 70 THEN 'Stable' ELSE 'Healthy' END AS segment
    FROM scenarios
)
SELECT scenario, segment AS health_segment, count(*) AS n_companies,
    sum(is_churned)::BIGINT AS n_churned, sum(mrr)::BIGINT AS total_mrr,
    count(*) FILTER (segment <> h.health_segment) AS n_moved_in
FROM rescored JOIN features_health h USING (company_id)
GROUP BY scenario, segment
