-- Each id's delays and failures over its three latest invoices.
-- uses: latest_billing
SELECT company_id,
    count(*)::INT AS n_months,
    max(month) AS last_month,
    avg(payment_delay_days::DOUBLE) AS avg_payment_delay,
    coalesce(sum(payment_failed), 0)::BIGINT AS payment_failures
FROM (FROM latest_billing QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY month DESC) <= 3)
GROUP BY company_id
