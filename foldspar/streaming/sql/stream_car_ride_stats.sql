SELECT
    car_id,
    count(*) AS ride_count,
    count(DISTINCT user_id) AS nunique_user_id,
    min(COLUMNS('^(speed_avg|distance|rating)$')) AS "\1_min",
    max(COLUMNS('^(speed_avg|distance|rating)$')) AS "\1_max",
    avg(COLUMNS('^(speed_avg|distance|rating)$')) AS "\1_mean",
    stddev_samp(COLUMNS('^(speed_avg|distance|rating)$')) AS "\1_std",
    ifnull(sum(COLUMNS('^(speed_avg|distance|rating)$')), 0) AS "\1_sum"
FROM rides_info
WHERE car_id IS NOT NULL
GROUP BY car_id
