-- The monthly totals once all invoices and corrections have arrived.
-- uses: latest_billing
SELECT month, count(*) AS n_invoices,
    coalesce(sum(invoice_amount), 0)::BIGINT AS invoiced_amount,
    count(*) FILTER (payment_delay_days > 15) AS n_late,
    count(*) FILTER (payment_failed = 1) AS n_failed,
    coalesce(sum(invoice_amount) FILTER (payment_failed = 1), 0)::BIGINT AS failed_amount
FROM latest_billing
GROUP BY month
