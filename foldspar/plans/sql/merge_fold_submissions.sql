SELECT run, learner, car_id, avg(value) AS target_reg, count(value)::INT AS folds_used
FROM (
    SELECT run, learner, car_id, fold, avg(prediction) AS value
    FROM reg_predictions WHERE fold BETWEEN 1 AND 5 GROUP BY ALL
)
GROUP BY ALL
HAVING count(*) = 5
