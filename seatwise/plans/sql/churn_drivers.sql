-- The model's features by the size of their coefficient.
-- uses: churn_model_fit
SELECT term AS feature, rounded AS coefficient, abs(rounded) AS abs_importance,
    if(rounded > 0, 'increases churn', 'decreases churn') AS direction,
    (row_number() OVER (ORDER BY abs(rounded) DESC, term))::INT AS driver_rank
FROM (SELECT term, round_even(coefficient * 1000, 0) / 1000 AS rounded FROM churn_model_fit)
WHERE term <> 'intercept'
