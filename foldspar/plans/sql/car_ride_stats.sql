WITH rides AS (
    SELECT
        car_id, user_id, age, sex,
        COLUMNS([
            'speed_max', 'speed_avg', 'ride_duration', 'distance', 'ride_cost', 'rating',
            'stop_times', 'refueling', 'user_ride_quality', 'deviation_normal', 'age',
            'user_rating', 'user_rides', 'user_time_accident'
        ]) AS "m_\0"
    FROM {{prepare_rides}}
    WHERE car_id IS NOT NULL
), centred AS (
    SELECT *, COLUMNS('^m_(.*)') - avg(COLUMNS('^m_(.*)')) OVER (PARTITION BY car_id) AS "c_\1"
    FROM rides
)
SELECT
    car_id,
    count(DISTINCT user_id) AS nunique_user_id,
    avg(age) AS mean_age,
    avg(sex) AS mean_sex,
    max(COLUMNS('^m_(.*)')) AS "car_id_\1_max",
    median(COLUMNS('^m_(.*)')::DOUBLE) AS "car_id_\1_median",
    min(COLUMNS('^m_(.*)')) AS "car_id_\1_min",
    stddev_samp(COLUMNS('^m_(.*)')) AS "car_id_\1_std",
    CASE
        WHEN count(COLUMNS('^c_(.*)')) < 3 THEN NULL
        WHEN stddev_samp(COLUMNS('^c_(.*)')) < 1e-9 THEN 0
        ELSE skewness(COLUMNS('^c_(.*)'))
    END AS "car_id_\1_skew",
    ifnull(sum(COLUMNS('^m_(.*)')), 0) AS "car_id_\1_sum"
FROM centred
GROUP BY car_id
