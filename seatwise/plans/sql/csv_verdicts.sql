-- Every record with its fields by column name, and the reason to reject it, if any.
-- uses: csv_records
WITH declared (feed, header) AS (
    VALUES ('companies', 'company_id,company_name,industry,company_size,region,plan_tier,'
            || 'seats_licensed,mrr,signup_date,is_churned,churn_month'),
        ('usage_monthly', 'company_id,month,active_users,logins,features_used,key_action_count'),
        ('support_monthly', 'company_id,month,tickets_raised,avg_resolution_hours,tickets_breached_sla'),
        ('billing_monthly', 'company_id,month,invoice_amount,payment_delay_days,payment_failed')
), headers AS (
    SELECT file_name, string_split(line, ',') AS names
    FROM csv_lines JOIN declared USING (feed)
    WHERE line_no = 1 AND list_sort(names) = list_sort(string_split(header, ','))
), cells AS (
    SELECT file_name, line_no, unnest(names) AS name, unnest(fields) AS cell
    FROM csv_records JOIN headers USING (file_name)
    WHERE len(fields) = len(names)
), contents AS (
    SELECT file_name, line_no, map_from_entries(list((name, cell))) AS field,
        bool_or(name IN ('company_id', 'month') AND cell IS NULL) AS lacks_key,
        bool_and(CASE
            WHEN cell IS NULL THEN true
            WHEN name IN ('company_id', 'company_name', 'industry', 'company_size', 'region', 'plan_tier') THEN true
            WHEN name IN ('month', 'signup_date', 'churn_month')
                THEN regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    AND coalesce(year(try_cast(cell AS DATE)) > 0, false)
            WHEN name = 'avg_resolution_hours'
                THEN regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')
                    AND coalesce(isfinite(try_cast(cell AS DOUBLE)), false)
            WHEN name IN ('is_churned', 'payment_failed')
                THEN regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS INT) IS NOT NULL
            ELSE regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL
        END) AS all_fit
    FROM cells
    GROUP BY file_name, line_no
)
SELECT file_name, line_no, feed, line, CASE WHEN all_fit THEN field END AS field,
    CASE WHEN names IS NULL THEN 'bad_header' WHEN all_fit IS NULL THEN 'bad_shape'
        WHEN lacks_key THEN 'missing_key' WHEN NOT all_fit THEN 'bad_value' END AS reason
FROM csv_records LEFT JOIN headers USING (file_name) LEFT JOIN contents USING (file_name, line_no)
