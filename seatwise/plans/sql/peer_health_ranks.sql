-- Each active account among the active accounts of its industry and size.
-- uses: features_health
SELECT company_id, health_score,
    count(*) OVER peers AS n_peers,
    rank() OVER (peers ORDER BY health_score DESC) AS peer_rank,
    (quantile_disc(health_score, 0.5) OVER peers - quantile_disc(-health_score, 0.5) OVER peers) / 2 AS peer_median
FROM features_health
WHERE is_churned = 0
WINDOW peers AS (PARTITION BY industry, company_size)
