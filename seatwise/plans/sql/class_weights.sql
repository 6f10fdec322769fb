-- Each class's share of the test places, by largest remainder, and its training weight.
WITH classes AS (
    SELECT is_churned, count(*) AS n_accounts, sum(count(*)) OVER () AS n, (n + 3) // 4 AS places
    FROM companies
    GROUP BY is_churned
), quotas AS (
    SELECT *, n_accounts * places // n AS rounded_down,
        row_number() OVER (ORDER BY n_accounts * places % n DESC, is_churned) AS turn
    FROM classes
)
SELECT is_churned, n_accounts,
    (rounded_down + (turn <= places - sum(rounded_down) OVER ())::INT)::BIGINT AS n_test,
    n_accounts - n_test AS n_train,
    (n - places) / nullif(2 * n_train, 0) AS weight
FROM quotas
