-- Each account's cohort, drawn by a seeded hash of its id.
-- uses: cohort_priors
SELECT company_id,
    CASE WHEN draw < p_healthy THEN 'healthy' WHEN draw < p_healthy + p_declining THEN 'declining'
        ELSE 'problematic' END AS cohort
FROM (SELECT *, ('0x' || md5('cohort:42:' || company_id)[:13])::BIGINT / pow(16, 13) AS draw FROM cohort_priors)
