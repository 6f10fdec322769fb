-- Each account's score on every Monday after any delivery at all, from the rows loaded before that day.
-- uses: deliveries_and_plans
WITH runs AS (
    SELECT DISTINCT (date_trunc('week', loaded_at) + INTERVAL 7 DAY)::DATE AS run FROM deliveries_and_plans
), versions AS (
    SELECT *, lead(loaded_at, 1, 'infinity') OVER (PARTITION BY feed, company_id, month ORDER BY loaded_at) AS replaced
    FROM deliveries_and_plans
), seen AS (
    FROM runs JOIN versions ON loaded_at < run AND run <= replaced
    WHERE feed <> 'plans' OR seats_licensed IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, company_id, run ORDER BY month DESC) <= 3
), features AS (
    SELECT company_id, run, arg_max(seats_licensed, month) AS seats,
        coalesce(avg(active_users::DOUBLE), 0) AS users, coalesce(avg(features_used::DOUBLE), 0) AS features,
        first(active_users ORDER BY month) FILTER (feed = 'usage') AS first_users,
        last(active_users ORDER BY month) FILTER (feed = 'usage') AS last_users,
        coalesce(avg(avg_resolution_hours ORDER BY month DESC), 0) AS hours,
        coalesce(CASE WHEN sum(tickets_raised) > 0 THEN sum(tickets_breached_sla) / sum(tickets_raised) END, 0)
            AS breach_rate,
        coalesce(avg(payment_delay_days::DOUBLE), 0) AS delay, sum(payment_failed) AS failures
    FROM seen SEMI JOIN companies USING (company_id)
    GROUP BY company_id, run
)
SELECT company_id, run, round_even((
    0.40e0 * (0.65e0 * (least(greatest(if(seats > 0, users / seats, 0), 0), 1) * 100)
        + 0.35e0 * (least(greatest(features / 12, 0), 1) * 100))
    + 0.25e0 * (0.5e0 * (least(greatest((72 - hours) / 68, 0), 1) * 100)
        + 0.5e0 * (least(greatest(1 - breach_rate, 0), 1) * 100))
    + 0.20e0 * (0.6e0 * (least(greatest((30 - delay) / 30, 0), 1) * 100) + 0.4e0 * if(failures > 0, 40, 100))
    + 0.15e0 * (least(greatest(coalesce((last_users - first_users) / nullif(first_users, 0), 0) + 0.5e0, 0), 1) * 100)
    ) * 10, 0) / 10 AS health_score
FROM features
