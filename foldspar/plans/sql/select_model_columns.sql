WITH counts AS (
    UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM starter_cars)
    ON COLUMNS(*) INTO NAME column_name VALUE n
)
SELECT
    column_name,
    list_position([
        'car_id', 'model', 'car_type', 'fuel_type', 'car_rating', 'year_to_start', 'riders',
        'year_to_work', 'rating_mean', 'distance_total', 'speed_top', 'quality_median',
        'stops_mean', 'deviation_mean', 'deviation_normal_count', 'driver_count', 'target_reg',
        'target_class'
    ], column_name)::INT AS place,
    CASE
        WHEN column_name = 'car_id' THEN 'key'
        WHEN column_name IN ('target_reg', 'target_class') THEN 'target'
        WHEN column_name IN ('model', 'car_type', 'fuel_type') THEN 'categorical'
        ELSE 'numeric'
    END AS role,
    n = 1 AS is_constant,
    column_name = 'driver_count' AS is_excluded,
    role IN ('numeric', 'categorical') AND NOT is_constant AND NOT is_excluded AS is_feature
FROM counts
