-- The test accounts are the first of each class in the order of a seeded hash.
-- uses: class_weights
SELECT company_id, is_churned,
    row_number() OVER (PARTITION BY is_churned ORDER BY md5('split:42:' || company_id), company_id) <= n_test
        AS is_test
FROM companies JOIN class_weights USING (is_churned)
