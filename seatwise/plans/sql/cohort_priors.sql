-- Each account's chances of the three cohorts.
SELECT company_id,
    healthy / (healthy + declining + problematic) AS p_healthy,
    declining / (healthy + declining + problematic) AS p_declining,
    problematic / (healthy + declining + problematic) AS p_problematic
FROM (
    SELECT company_id,
        (CASE company_size WHEN 'Enterprise' THEN [0.72, 0.20, 0.08] WHEN 'Mid' THEN [0.58, 0.27, 0.15]
            ELSE [0.42, 0.30, 0.28] END)::DOUBLE[] AS by_size,
        CASE plan_tier WHEN 'Enterprise' THEN by_size[1] + 0.10e0
            WHEN 'Basic' THEN greatest(by_size[1] - 0.10e0, 0.05e0) ELSE by_size[1] END AS healthy,
        by_size[2] AS declining,
        CASE plan_tier WHEN 'Enterprise' THEN greatest(by_size[3] - 0.10e0, 0.02e0)
            WHEN 'Basic' THEN by_size[3] + 0.10e0 ELSE by_size[3] END AS problematic
    FROM companies
)
