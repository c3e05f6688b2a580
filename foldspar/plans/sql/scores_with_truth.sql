-- The class scores of training cars, with the place of their true class.
SELECT run, learner, fold, scores, list_position(classes, target_class) AS truth
FROM {{scored_class_rows}} JOIN car_train USING (car_id)
WHERE list_contains(classes, target_class)
