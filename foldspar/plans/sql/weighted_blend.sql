WITH v AS {{learner_values}}, errors AS (
    SELECT run, learner, sqrt(avg((value - target_reg) ** 2)) AS rmse
    FROM v JOIN car_train USING (car_id) GROUP BY run, learner HAVING rmse > 1e-13
), weights AS (
    SELECT run, learner, 1 / rmse / sum(1 / rmse) OVER (PARTITION BY run) AS weight FROM errors
)
SELECT
    run,
    car_id,
    sum(weight * value) AS target_reg,
    sum(weight) AS weight_present,
    target_reg / weight_present AS renormalised
FROM v JOIN weights USING (run, learner)
GROUP BY run, car_id
