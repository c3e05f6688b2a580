WITH stats AS (
    PIVOT (SELECT * FROM car_train WHERE model IS NOT NULL)
    ON target_class IN ('battery', 'brakes', 'cooling', 'gearbox', 'ignition', 'steering')
    USING
        avg(car_rating::DOUBLE) AS car_rating_mean_tenc,
        median(car_rating::DOUBLE) AS car_rating_median_tenc,
        avg(riders::DOUBLE) AS riders_mean_tenc,
        median(riders::DOUBLE) AS riders_median_tenc,
        avg(year_to_work::DOUBLE) AS year_to_work_mean_tenc,
        median(year_to_work::DOUBLE) AS year_to_work_median_tenc
    GROUP BY model
), filled AS (
    SELECT model, ifnull(COLUMNS('_tenc$'), 0) FROM stats
)
SELECT split, car_id, model, COLUMNS('_tenc$')
FROM {{train_and_test_cars}} LEFT JOIN filled USING (model)
