-- The size of each table that the weekly run stores.
-- uses: features_health
SELECT output_name, count(*) AS n_rows, n_columns,
    count(*) FILTER (health_segment = 'At-Risk') AS n_at_risk,
    sum(mrr)::BIGINT AS total_mrr
FROM (
    SELECT *, unnest(['features_health', 'features_final']) AS output_name, unnest([24, 28]) AS n_columns
    FROM features_health
)
GROUP BY output_name, n_columns
UNION ALL SELECT 'churn_feature_importance', 3, 4, NULL, NULL
