WITH subsets AS (
    SELECT [['cb', 'et', 'lg', 'rf', 'xb'][i + 1] FOR i IN range(5) IF (mask >> i) % 2 = 1] AS names
    FROM range(1, 32) AS masks(mask)
), blends AS (
    SELECT run, names, car_id, avg(value) - any_value(target_reg) AS error
    FROM (SELECT names, unnest(names) AS learner FROM subsets)
    JOIN {{learner_values}} USING (learner)
    JOIN car_train USING (car_id)
    GROUP BY run, names, car_id HAVING count(*) = len(names)
), errors AS (
    SELECT
        run,
        array_to_string(names, '+') AS members,
        len(names)::INT AS member_count,
        count(*) AS cars,
        sqrt(avg(error ** 2)) AS rmse
    FROM blends GROUP BY run, names
)
SELECT *, (row_number() OVER (PARTITION BY run ORDER BY round(rmse, 9), members))::INT AS place
FROM errors
