WITH labels AS (
    SELECT * FROM class_predictions WHERE learner = 'cb' AND label IS NOT NULL
), winners AS (
    SELECT car_id, label AS target_class
    FROM labels WHERE run = (SELECT max(run) FROM labels) GROUP BY car_id, label
    QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY count(*) DESC, label) = 1
)
SELECT * FROM car_test LEFT JOIN winners USING (car_id)
