-- Each account's key figures as text.
-- uses: features_health
SELECT company_id,
    if(company_name <> '', company_name || ' ' || company_id, company_id) AS title,
    strftime(signup_date, '%Y-%m-%d') AS signup_text,
    format('Rs.{:,}', mrr) AS mrr_text,
    printf('%.1f%%', seat_utilization * 100) AS utilization_text,
    printf('%s %.1f', health_segment, health_score) AS health_text
FROM features_health
