-- One row per starter car and numeric column.
SELECT
    car_id,
    target_class,
    unnest(range(13)) AS place,
    unnest([
        'car_rating', 'year_to_start', 'riders', 'year_to_work', 'rating_mean',
        'distance_total', 'speed_top', 'quality_median', 'stops_mean', 'deviation_mean',
        'deviation_normal_count', 'driver_count', 'target_reg'
    ]) AS column_name,
    unnest([
        car_rating, year_to_start, riders, year_to_work, rating_mean, distance_total, speed_top,
        quality_median, stops_mean, deviation_mean, deviation_normal_count, driver_count,
        target_reg
    ]::DOUBLE[]) AS x
FROM starter_cars
