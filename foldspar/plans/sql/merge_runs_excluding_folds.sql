WITH kept AS (
    SELECT run, learner, fold, car_id, avg(prediction) AS value
    FROM reg_predictions
    WHERE NOT (run = (SELECT min(run) FROM reg_predictions) AND fold = 2)
        AND NOT (run = (SELECT max(run) FROM reg_predictions) AND fold IN (1, 4))
    GROUP BY ALL
)
SELECT car_id, avg(value) AS target_reg, count(value)::INT AS sources_used
FROM kept
GROUP BY car_id
HAVING count(*) = (SELECT count(DISTINCT (run, learner, fold)) FROM kept)
