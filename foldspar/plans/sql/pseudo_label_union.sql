WITH labels AS (
    SELECT car_id, avg(prediction) AS target_reg
    FROM reg_predictions WHERE run = (SELECT max(run) FROM reg_predictions) GROUP BY car_id
)
SELECT false AS is_pseudo, * EXCLUDE (target_class) FROM car_train
UNION ALL
SELECT true, * FROM car_test LEFT JOIN labels USING (car_id)
