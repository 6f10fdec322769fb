-- Each account's revenue against the list price of its seats.
SELECT company_id, mrr, price_per_seat,
    seats_licensed * price_per_seat AS list_mrr,
    mrr - list_mrr AS mrr_gap,
    CASE WHEN list_mrr > 0 THEN 100 * mrr_gap // list_mrr END AS gap_pct,
    CASE WHEN list_mrr > 0 THEN 100 * abs(mrr_gap) > 15 * list_mrr END AS outside_band
FROM companies LEFT JOIN plan_prices USING (plan_tier)
