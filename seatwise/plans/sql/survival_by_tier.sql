-- The Kaplan-Meier curve of each plan tier, without the leavers whose month is unknown.
-- uses: account_month_spine
WITH lives AS (
    SELECT *, is_churned = 1 AND churn_month IS NULL AS undated
    FROM account_month_spine JOIN companies USING (company_id)
)
SELECT *, product(1 - hazard) OVER (PARTITION BY plan_tier ORDER BY months_since_signup) AS survival
FROM (
    SELECT plan_tier, months_since_signup, count(*) AS n_observed, count(*) FILTER (is_churn_month) AS n_leaving,
        (SELECT count(DISTINCT company_id) FROM lives u WHERE u.undated AND u.plan_tier = l.plan_tier)
            AS n_undated_leavers,
        n_leaving / n_observed AS hazard
    FROM lives l
    WHERE plan_tier IS NOT NULL AND NOT undated
    GROUP BY plan_tier, months_since_signup
)
