-- The accepted lines of usage, support and billing files, typed.
-- uses: csv_verdicts
SELECT file_name, line_no, feed,
    field['company_id'] AS company_id,
    field['month']::DATE AS month,
    field['active_users']::BIGINT AS active_users,
    field['logins']::BIGINT AS logins,
    field['features_used']::BIGINT AS features_used,
    field['key_action_count']::BIGINT AS key_action_count,
    field['tickets_raised']::BIGINT AS tickets_raised,
    field['avg_resolution_hours']::DOUBLE AS avg_resolution_hours,
    field['tickets_breached_sla']::BIGINT AS tickets_breached_sla,
    field['invoice_amount']::BIGINT AS invoice_amount,
    field['payment_delay_days']::BIGINT AS payment_delay_days,
    field['payment_failed']::INT AS payment_failed
FROM csv_verdicts
WHERE reason IS NULL AND feed <> 'companies'
