SELECT
    run, learner, fold,
    count(*) AS scored,
    sqrt(avg((y - p) ** 2)) AS rmse,
    avg(abs(y - p)) AS mae,
    avg((y - p) ** 2) AS mse,
    if(min(y) = max(y), NULL, 1 - mse / var_pop(y)) AS r2,
    if(min(y) < 0, NULL, avg((ln(1 + greatest(y, 0)) - ln(1 + p)) ** 2)) AS msle,
    if(min(y) = max(y), NULL, 1 - var_pop(y - p) / var_pop(y)) AS explained_variance
FROM (
    SELECT run, learner, fold, target_reg AS y, greatest(prediction, 0) AS p
    FROM reg_predictions JOIN car_train USING (car_id) WHERE prediction IS NOT NULL
)
GROUP BY run, learner, fold
