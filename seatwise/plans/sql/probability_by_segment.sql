-- The mean churn probability of each health segment.
-- uses: features_final
SELECT health_segment, count(*) AS n_companies,
    round_even(avg(round(churn_probability * 1000)), 0) / 1000 AS mean_probability,
    (row_number() OVER (ORDER BY mean_probability DESC, health_segment))::INT AS risk_rank
FROM features_final
GROUP BY health_segment
