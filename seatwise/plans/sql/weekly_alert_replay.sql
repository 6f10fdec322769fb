-- The At-Risk runs of each account, grouped by the next run in which it was not At-Risk.
-- uses: weekly_scores
SELECT s.company_id, min(s.run) AS raised_on, calm.run AS cleared_on,
    arg_min(s.health_score, s.run) AS first_score, min(s.health_score) AS lowest_score
FROM (FROM weekly_scores WHERE health_score < 40) s
ASOF LEFT JOIN (FROM weekly_scores WHERE health_score >= 40) calm ON s.company_id = calm.company_id AND s.run < calm.run
GROUP BY s.company_id, calm.run
