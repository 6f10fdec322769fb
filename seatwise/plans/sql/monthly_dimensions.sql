-- Each account's unrounded dimensions in every month of its life, from the three latest rows up to then.
-- uses: account_month_spine, latest_usage, latest_support, latest_billing
WITH life AS (
    SELECT company_id, month AS as_of FROM account_month_spine
), usage AS (
    SELECT company_id, as_of, avg(active_users::DOUBLE) AS users, avg(features_used::DOUBLE) AS features,
        (last(active_users ORDER BY month) - first(active_users ORDER BY month))
            / nullif(first(active_users ORDER BY month), 0) AS trend
    FROM (
        FROM life JOIN latest_usage USING (company_id) WHERE month <= as_of
        QUALIFY row_number() OVER (PARTITION BY company_id, as_of ORDER BY month DESC) <= 3
    )
    GROUP BY company_id, as_of
), support AS (
    SELECT company_id, as_of, avg(avg_resolution_hours ORDER BY month DESC) AS hours,
        CASE WHEN sum(tickets_raised) > 0 THEN sum(tickets_breached_sla) / sum(tickets_raised) END AS breach_rate
    FROM (
        FROM life JOIN latest_support USING (company_id) WHERE month <= as_of
        QUALIFY row_number() OVER (PARTITION BY company_id, as_of ORDER BY month DESC) <= 3
    )
    GROUP BY company_id, as_of
), billing AS (
    SELECT company_id, as_of, avg(payment_delay_days::DOUBLE) AS delay, sum(payment_failed) AS failures
    FROM (
        FROM life JOIN latest_billing USING (company_id) WHERE month <= as_of
        QUALIFY row_number() OVER (PARTITION BY company_id, as_of ORDER BY month DESC) <= 3
    )
    GROUP BY company_id, as_of
)
SELECT company_id, as_of AS month,
    0.65e0 * (least(greatest(if(seats_licensed > 0, coalesce(users, 0) / seats_licensed, 0), 0), 1) * 100)
        + 0.35e0 * (least(greatest(coalesce(features, 0) / 12, 0), 1) * 100) AS product_health,
    0.5e0 * (least(greatest((72 - coalesce(hours, 0)) / 68, 0), 1) * 100)
        + 0.5e0 * (least(greatest(1 - coalesce(breach_rate, 0), 0), 1) * 100) AS support_health,
    0.6e0 * (least(greatest((30 - coalesce(delay, 0)) / 30, 0), 1) * 100)
        + 0.4e0 * if(failures > 0, 40, 100) AS billing_health,
    least(greatest(coalesce(trend, 0) + 0.5e0, 0), 1) * 100 AS trend_health
FROM life
JOIN companies USING (company_id)
LEFT JOIN usage USING (company_id, as_of)
LEFT JOIN support USING (company_id, as_of)
LEFT JOIN billing USING (company_id, as_of)
