-- The predictions that have any class score, with missing ones as 0.
SELECT
    car_id, run, learner, fold,
    [ifnull(p, 0) FOR p IN given] AS scores,
    ['battery', 'brakes', 'cooling', 'gearbox', 'ignition', 'steering'] AS classes
FROM (
    SELECT *, [
        battery_proba, brakes_proba, cooling_proba, gearbox_proba, ignition_proba, steering_proba
    ] AS given
    FROM class_predictions
)
WHERE list_count(given) > 0
