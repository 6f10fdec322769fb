-- A profile of every exported column, taken from the tables themselves.
-- uses: latest_usage, latest_support, latest_billing
WITH cells AS (
    SELECT 'companies' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM companies)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'usage_monthly', *
    FROM (SELECT COLUMNS(* EXCLUDE loaded_at)::VARCHAR FROM latest_usage)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'support_monthly', *
    FROM (SELECT COLUMNS(* EXCLUDE loaded_at)::VARCHAR FROM latest_support)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'billing_monthly', *
    FROM (SELECT COLUMNS(* EXCLUDE loaded_at)::VARCHAR FROM latest_billing)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
    count(cells.table_name) AS n_rows,
    n_rows - count(cell) AS n_null,
    count(DISTINCT cell) AS n_distinct,
    CASE WHEN column_name IN ('company_id', 'company_name', 'industry', 'company_size', 'region', 'plan_tier')
        THEN coalesce(sum(length(cell)), 0)::BIGINT END AS n_chars
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('companies', 'usage_monthly', 'support_monthly', 'billing_monthly') AND column_name <> 'loaded_at'
GROUP BY table_name, column_name
