WITH pairs AS (
    SELECT run, learner, fold, target_class AS y, label AS p
    FROM class_predictions JOIN car_train USING (car_id) WHERE label IS NOT NULL
), classes AS (
    SELECT
        run, learner, fold, class,
        count(*) FILTER (y = class AND p = class) AS tp,
        count(*) FILTER (y != class AND p = class) AS fp,
        count(*) FILTER (y = class AND p != class) AS fn
    FROM (SELECT *, unnest(list_distinct([y, p])) AS class FROM pairs)
    GROUP BY ALL
)
SELECT
    run, learner, fold,
    sum(tp + fn)::BIGINT AS scored,
    sum(tp) / scored AS accuracy,
    avg(2 * tp / (2 * tp + fp + fn)) AS f1_macro,
    2 * sum(tp) / sum(2 * tp + fp + fn) AS f1_micro,
    sum((tp + fn) * 2 * tp / (2 * tp + fp + fn)) / scored AS f1_weighted
FROM classes
GROUP BY run, learner, fold
