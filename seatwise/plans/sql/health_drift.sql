-- The population stability index of each dimension in each month, against all months before.
-- uses: monthly_dimensions
WITH counts AS (
    SELECT month, dimension, least(round_even(value * 100, 0)::INT // 1000, 9) AS band, count(*) AS n
    FROM (
        UNPIVOT monthly_dimensions
        ON product_health AS product, support_health AS support, billing_health AS billing, trend_health AS trend
        INTO NAME dimension VALUE value
    )
    GROUP BY ALL
), bands AS (
    SELECT g.month, g.dimension, g.band,
        coalesce(sum(n) FILTER (c.month = g.month), 0) AS now, coalesce(sum(n) FILTER (c.month < g.month), 0) AS before
    FROM (SELECT month, dimension, unnest(range(10)) AS band FROM (SELECT DISTINCT month, dimension FROM counts)) g
    LEFT JOIN counts c ON c.dimension = g.dimension AND c.band = g.band
    WHERE g.month > (SELECT min(month) FROM counts)
    GROUP BY ALL
), shares AS (
    SELECT month, dimension, now,
        (now + 0.5e0) / (sum(now) OVER whole + 5) AS p, (before + 0.5e0) / (sum(before) OVER whole + 5) AS q
    FROM bands
    WINDOW whole AS (PARTITION BY month, dimension)
)
SELECT month, dimension, sum(now)::BIGINT AS n_accounts, sum((p - q) * ln(p / q)) AS stability_index,
    CASE WHEN stability_index < 0.1 THEN 'stable' WHEN stability_index < 0.25 THEN 'shifting' ELSE 'shifted' END
        AS verdict
FROM shares
GROUP BY month, dimension
