WITH cars AS (
    SELECT * EXCLUDE (target_reg, target_class) FROM car_train
    UNION ALL
    SELECT * FROM car_test WHERE car_id NOT IN (SELECT car_id FROM car_train)
), users AS (
    SELECT * REPLACE (coalesce(user_time_accident, -1) AS user_time_accident) FROM driver_info
), joined AS (
    SELECT
        rides_info.*,
        cars.* EXCLUDE (car_id),
        users.* EXCLUDE (user_id),
        regexp_extract_all(ride_date, '0*([0-9]+)', 1) AS r,
        regexp_extract_all(first_ride_date, '0*([0-9]+)', 1) AS f
    FROM rides_info
    LEFT JOIN cars ON cars.car_id = rides_info.car_id
    LEFT JOIN users ON users.user_id = rides_info.user_id
)
SELECT * EXCLUDE (r, f) REPLACE (
    lpad(r[1], greatest(length(r[1]), 4)::INT, '0') || '-'
        || lpad(r[2], greatest(length(r[2]), 2)::INT, '0') || '-'
        || lpad(r[3], greatest(length(r[3]), 2)::INT, '0') AS ride_date,
    lpad(f[1], greatest(length(f[1]), 4)::INT, '0') || '-'
        || lpad(f[2], greatest(length(f[2]), 2)::INT, '0') || '-'
        || lpad(f[3], greatest(length(f[3]), 2)::INT, '0') AS first_ride_date
)
FROM joined
