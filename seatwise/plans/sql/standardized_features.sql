-- The model's features in population standard deviations from their means.
-- uses: features_health
SELECT company_id, is_churned,
    if(min(seat_utilization) OVER () = max(seat_utilization) OVER (), 0,
        (seat_utilization - avg(seat_utilization) OVER ()) / stddev_pop(seat_utilization) OVER ())
        AS z_seat_utilization,
    if(min(avg_resolution_hours) OVER () = max(avg_resolution_hours) OVER (), 0,
        (avg_resolution_hours - avg(avg_resolution_hours) OVER ()) / stddev_pop(avg_resolution_hours) OVER ())
        AS z_avg_resolution_hours,
    if(min(avg_payment_delay) OVER () = max(avg_payment_delay) OVER (), 0,
        (avg_payment_delay - avg(avg_payment_delay) OVER ()) / stddev_pop(avg_payment_delay) OVER ())
        AS z_avg_payment_delay
FROM features_health
