SELECT
    run,
    car_id,
    max(value) FILTER (learner = 'cb') AS target_cb,
    max(value) FILTER (learner = 'et') AS target_et,
    max(value) FILTER (learner = 'lg') AS target_lg,
    max(value) FILTER (learner = 'rf') AS target_rf,
    max(value) FILTER (learner = 'xb') AS target_xb,
    count(*) = 5 AS complete,
    min(value) AS min_row,
    max(value) AS max_row,
    avg(value) AS mean_row,
    median(value) AS median_row,
    stddev_pop(value) AS std_row,
    CASE WHEN count(*) < 3 THEN NULL WHEN std_row < 1e-9 THEN 0 ELSE skewness(centred) END
        AS skew_row,
    any_value(target_reg) AS target_reg
FROM (
    SELECT *, value - avg(value) OVER (PARTITION BY run, car_id) AS centred
    FROM {{learner_values}} WHERE learner IN ('cb', 'et', 'lg', 'rf', 'xb')
)
LEFT JOIN car_train USING (car_id)
GROUP BY run, car_id
