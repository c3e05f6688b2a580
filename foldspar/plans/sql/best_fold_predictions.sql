WITH v AS (
    SELECT run, learner, fold, car_id, avg(prediction) AS value
    FROM reg_predictions WHERE prediction IS NOT NULL GROUP BY ALL
), errors AS (
    SELECT run, learner, fold AS best_fold, sqrt(avg((value - target_reg) ** 2)) AS best_rmse
    FROM v JOIN car_train USING (car_id) GROUP BY run, learner, fold
), wanted AS (
    SELECT *, unnest((SELECT list(car_id) FROM car_test)) AS car_id
    FROM errors
    QUALIFY row_number()
        OVER (PARTITION BY run, learner ORDER BY round(best_rmse, 12), best_fold) = 1
)
SELECT
    run, learner, car_id, best_fold, best_rmse,
    max(value) FILTER (fold = best_fold) AS best_prediction,
    avg(value) AS bagged_prediction
FROM wanted LEFT JOIN v USING (run, learner, car_id)
GROUP BY ALL
