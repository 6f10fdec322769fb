-- The flagged months once both feeds have arrived, by listing the matching pairs.
SELECT company_id, month, count(*) AS n_matches,
    max(avg_resolution_hours) AS worst_resolution_hours, max(payment_delay_days) AS worst_delay_days
FROM (SELECT DISTINCT * FROM support_monthly WHERE avg_resolution_hours > 48) s
JOIN (SELECT DISTINCT * FROM billing_monthly WHERE payment_delay_days > 15) b USING (company_id, month)
WHERE b.loaded_at BETWEEN s.loaded_at - INTERVAL 168 HOUR AND s.loaded_at + INTERVAL 168 HOUR
GROUP BY company_id, month
