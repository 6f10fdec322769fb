-- Ready accounts, their revenue, and the spread of expansion scores in whole tenths.
-- uses: features_final
SELECT count(*) AS n_accounts,
    count(*) FILTER (expansion_flag = 'Expansion-Ready') AS n_ready,
    coalesce(sum(mrr) FILTER (expansion_flag = 'Expansion-Ready'), 0)::BIGINT AS ready_mrr,
    12 * ready_mrr AS ready_arr,
    round_even(avg(tenths), 0) / 10 AS mean_score,
    round_even(stddev_samp(tenths), 0) / 10 AS std_score,
    min(tenths) / 10 AS min_score,
    round_even(quantile_cont(tenths, 0.25), 0) / 10 AS p25,
    round_even(quantile_cont(tenths, 0.5), 0) / 10 AS p50,
    round_even(quantile_cont(tenths, 0.75), 0) / 10 AS p75,
    max(tenths) / 10 AS max_score
FROM (SELECT *, round(expansion_score * 10) AS tenths FROM features_final)
