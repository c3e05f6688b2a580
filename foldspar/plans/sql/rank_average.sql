WITH cells AS (
    UNPIVOT class_predictions ON COLUMNS('_proba$') INTO NAME class VALUE score
), ranked AS (
    SELECT *, (
        rank() OVER (PARTITION BY run, learner, fold, class ORDER BY score)
            + (count(*) OVER (PARTITION BY run, learner, fold, class, score) - 1) / 2
    ) / count(*) OVER (PARTITION BY run, learner, fold, class) AS pct
    FROM cells
)
SELECT
    run,
    car_id,
    avg(pct) FILTER (class = 'battery_proba') AS battery_rank,
    avg(pct) FILTER (class = 'brakes_proba') AS brakes_rank,
    avg(pct) FILTER (class = 'cooling_proba') AS cooling_rank,
    avg(pct) FILTER (class = 'gearbox_proba') AS gearbox_rank,
    avg(pct) FILTER (class = 'ignition_proba') AS ignition_rank,
    avg(pct) FILTER (class = 'steering_proba') AS steering_rank
FROM (SELECT run, car_id, learner, class, avg(pct) AS pct FROM ranked GROUP BY ALL)
GROUP BY run, car_id
