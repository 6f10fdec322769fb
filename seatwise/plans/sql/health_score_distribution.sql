-- The spread of health scores, counted in whole tenths.
-- uses: features_health
SELECT count(*) AS n_accounts,
    round_even(avg(tenths), 0) / 10 AS mean_score,
    round_even(stddev_samp(tenths), 0) / 10 AS std_score,
    min(tenths) / 10 AS min_score,
    round_even(quantile_cont(tenths, 0.25), 0) / 10 AS p25,
    round_even(quantile_cont(tenths, 0.5), 0) / 10 AS p50,
    round_even(quantile_cont(tenths, 0.75), 0) / 10 AS p75,
    max(tenths) / 10 AS max_score
FROM (SELECT round(health_score * 10) AS tenths FROM features_health)
