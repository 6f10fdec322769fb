-- The active accounts that were above their seats, or below half of them, in all three latest months.
-- uses: recent_usage_rows
SELECT company_id,
    if(bool_and(active_users > seats_licensed), 'true_up', 'downsize_risk') AS finding,
    seats_licensed,
    if(finding = 'true_up', min(active_users), max(active_users)) AS seats_needed,
    seats_needed - seats_licensed AS seat_gap,
    mrr / seats_licensed * seat_gap + 0e0 AS mrr_effect
FROM companies JOIN recent_usage_rows USING (company_id)
WHERE is_churned = 0 AND seats_licensed > 0 AND active_users >= 0
GROUP BY company_id, seats_licensed, mrr
HAVING count(*) = 3 AND (bool_and(active_users > seats_licensed) OR bool_and(active_users < seats_licensed / 2))
