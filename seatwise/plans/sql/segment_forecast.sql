-- Twelve steps of the Markov chain over the segments.
-- uses: segment_transitions, monthly_health_history
WITH RECURSIVE states (state) AS (
    VALUES ('At-Risk'), ('Stable'), ('Healthy'), ('Churned')
), chances AS (
    SELECT state, coalesce(to_state, state) AS target,
        coalesce(sum(n_accounts) / sum(sum(n_accounts)) OVER (PARTITION BY state), 1) AS chance
    FROM states LEFT JOIN segment_transitions ON state = from_segment
    GROUP BY state, to_state
), steps (months_ahead, state, accounts, mrr) AS (
    SELECT 0, health_segment, count(*)::DOUBLE, sum(mrr)::DOUBLE
    FROM monthly_health_history JOIN companies USING (company_id)
    WHERE month = DATE '2025-01-01' AND is_churned = 0
    GROUP BY health_segment
    UNION ALL
    SELECT months_ahead + 1, target, sum(accounts * chance), sum(mrr * chance)
    FROM steps JOIN chances USING (state)
    WHERE months_ahead < 12
    GROUP BY months_ahead, target
)
SELECT months_ahead, state, coalesce(accounts, 0) AS expected_accounts, coalesce(mrr, 0) AS expected_mrr
FROM (SELECT unnest(range(13))::INT AS months_ahead, state FROM states) LEFT JOIN steps USING (months_ahead, state)
