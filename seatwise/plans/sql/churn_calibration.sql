-- Predicted against observed churn in ten bands of probability.
-- uses: churn_predictions
SELECT band::INT AS band,
    (SELECT count(*) FROM churn_predictions WHERE is_test) AS n_test,
    count(probability) AS n_accounts,
    count(*) FILTER (is_churned = 1) AS n_churned,
    avg(probability) AS mean_probability,
    avg(is_churned::DOUBLE) AS churn_rate
FROM range(10) bands (band)
LEFT JOIN churn_predictions ON is_test AND least(floor(probability * 10), 9) = band
GROUP BY band
