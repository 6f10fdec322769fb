-- Each id's tickets over its three latest months of support.
-- uses: latest_support
SELECT company_id,
    count(*)::INT AS n_months,
    avg(avg_resolution_hours ORDER BY month DESC) AS avg_resolution_hours,
    coalesce(sum(tickets_raised), 0)::BIGINT AS total_tickets,
    coalesce(sum(tickets_breached_sla), 0)::BIGINT AS total_breached,
    if(total_tickets > 0, total_breached / total_tickets, 0) AS sla_breach_rate
FROM (FROM latest_support QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY month DESC) <= 3)
GROUP BY company_id
