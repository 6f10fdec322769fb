-- Unknown ids in each feed, with the id that was probably meant.
-- uses: all_deliveries
SELECT table_name, raw_id, n_rows, repaired_id,
    CASE WHEN repaired_id IS NULL THEN 'unreadable'
        WHEN repaired_id IN (SELECT company_id FROM companies) THEN 'repaired' ELSE 'unknown' END AS status
FROM (
    SELECT *, ltrim(regexp_extract(raw_id, '[0-9]+'), '0') AS digits,
        CASE WHEN regexp_full_match(raw_id, ' *([Cc][Uu][Ss][Tt][_-])?[0-9]+ *')
            THEN 'CUST_' || repeat('0', 4 - length(digits)) || digits END AS repaired_id
    FROM (
        SELECT table_name, company_id AS raw_id, count(*) AS n_rows
        FROM all_deliveries ANTI JOIN companies USING (company_id)
        GROUP BY table_name, company_id
    )
)
