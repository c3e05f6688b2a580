SELECT
    column_name,
    count(x) AS value_count,
    avg(x) AS mean,
    stddev_samp(x) AS std,
    min(x) AS minimum,
    quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75,
    max(x) AS maximum
FROM {{ride_measure_values}}
GROUP BY column_name
