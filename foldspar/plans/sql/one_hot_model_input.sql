WITH fitted AS (
    SELECT
        avg(car_rating) AS car_rating_mean, stddev_pop(car_rating) AS car_rating_std,
        avg(year_to_start) AS year_to_start_mean, stddev_pop(year_to_start) AS year_to_start_std,
        avg(riders) AS riders_mean, stddev_pop(riders) AS riders_std,
        avg(year_to_work) AS year_to_work_mean, stddev_pop(year_to_work) AS year_to_work_std,
        list_sort(list(DISTINCT model), 'ASC', 'NULLS LAST') AS models,
        list_sort(list(DISTINCT car_type), 'ASC', 'NULLS LAST') AS car_types,
        list_sort(list(DISTINCT fuel_type), 'ASC', 'NULLS LAST') AS fuel_types
    FROM car_train
)
SELECT
    split,
    car_id,
    (car_rating - f.car_rating_mean) / if(f.car_rating_std = 0, 1, f.car_rating_std)
        AS car_rating,
    (year_to_start - f.year_to_start_mean) / if(f.year_to_start_std = 0, 1, f.year_to_start_std)
        AS year_to_start,
    (riders - f.riders_mean) / if(f.riders_std = 0, 1, f.riders_std)
        AS riders,
    (year_to_work - f.year_to_work_mean) / if(f.year_to_work_std = 0, 1, f.year_to_work_std)
        AS year_to_work,
    [(v IS NOT DISTINCT FROM model)::INT FOR v IN ifnull(f.models, [])] AS model_flags,
    [(v IS NOT DISTINCT FROM car_type)::INT FOR v IN ifnull(f.car_types, [])] AS car_type_flags,
    [(v IS NOT DISTINCT FROM fuel_type)::INT FOR v IN ifnull(f.fuel_types, [])] AS fuel_type_flags
FROM (SELECT *, (SELECT fitted FROM fitted) AS f FROM {{train_and_test_cars}})
