-- Each account's successive different records, with the time for which each held.
SELECT company_id, (row_number() OVER in_order)::INT AS version_no, unnest(record), changed_at AS valid_from,
    lead(changed_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM (
    SELECT company_id, changed_at,
        struct_pack(company_name, industry, company_size, region, plan_tier, seats_licensed, mrr, signup_date,
            is_churned, churn_month) AS record
    FROM (
        FROM companies
        UNION ALL BY NAME
        FROM company_updates QUALIFY row_number() OVER (PARTITION BY company_id, changed_at ORDER BY update_id DESC) = 1
    )
    QUALIFY record IS DISTINCT FROM lag(record) OVER (PARTITION BY company_id ORDER BY changed_at NULLS FIRST)
)
WINDOW in_order AS (PARTITION BY company_id ORDER BY changed_at NULLS FIRST)
