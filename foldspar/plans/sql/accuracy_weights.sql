SELECT *, round_even(accuracy / nullif(sum(accuracy) OVER (PARTITION BY run), 0), 7) AS weight
FROM (
    SELECT run, learner, count(*) AS scored, avg((label = target_class)::INT) AS accuracy
    FROM class_predictions JOIN car_train USING (car_id)
    WHERE label IS NOT NULL GROUP BY run, learner
)
