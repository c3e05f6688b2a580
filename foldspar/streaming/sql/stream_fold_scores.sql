SELECT run, learner, fold, received, missing, coalesce(scored, 0) AS scored, rmse, mae
FROM (
    SELECT run, learner, fold, count(*) AS received, count(*) - count(prediction) AS missing
    FROM reg_predictions GROUP BY ALL
)
LEFT JOIN {{regression_metrics}} USING (run, learner, fold)
