-- One row per ride and measure.
SELECT
    car_id,
    unnest([
        'speed_max', 'speed_avg', 'ride_duration', 'distance', 'ride_cost', 'rating',
        'stop_times', 'refueling', 'user_ride_quality', 'deviation_normal'
    ]) AS column_name,
    unnest([
        speed_max, speed_avg, ride_duration, distance, ride_cost, rating, stop_times, refueling,
        user_ride_quality, deviation_normal
    ]::DOUBLE[]) AS x
FROM rides_info
