WITH v AS {{learner_values}}
SELECT
    run,
    a.learner AS learner_a,
    b.learner AS learner_b,
    count(*) AS cars,
    if(least(stddev_pop(a.value), stddev_pop(b.value)) > 1e-12, corr(a.value, b.value), NULL)
        AS correlation
FROM v AS a JOIN v AS b USING (run, car_id)
WHERE a.learner < b.learner
GROUP BY ALL
