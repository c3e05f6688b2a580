SELECT
    ride_id, car_id, user_id,
    if(user_id IS NULL, NULL, dense_rank() OVER (ORDER BY user_id NULLS LAST) - 1) AS user_code
FROM rides_info
