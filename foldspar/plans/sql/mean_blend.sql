SELECT run, car_id, avg(value) AS target_reg
FROM {{learner_values}}
WHERE learner IN ('cb', 'xb', 'et')
GROUP BY run, car_id
HAVING count(*) = 3
