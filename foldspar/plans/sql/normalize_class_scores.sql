SELECT
    car_id, run, learner, fold,
    scores[1] / total AS battery_proba,
    scores[2] / total AS brakes_proba,
    scores[3] / total AS cooling_proba,
    scores[4] / total AS gearbox_proba,
    scores[5] / total AS ignition_proba,
    scores[6] / total AS steering_proba,
    if(total IS NULL, NULL, classes[list_position(scores, list_max(scores))]) AS predicted_class
FROM (
    SELECT *, if(list_sum(scores) > 0, list_sum(scores), NULL) AS total
    FROM {{scored_class_rows}}
)
