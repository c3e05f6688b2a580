WITH lines AS (
    SELECT 'reg' AS kind, run, learner, fold, car_id, greatest(prediction, 0) AS amount
    FROM reg_predictions
    UNION ALL
    SELECT 'label', run, learner, fold, car_id, 0 FROM class_predictions WHERE label IS NOT NULL
    UNION ALL
    SELECT 'proba', run, learner, fold, car_id, list_sum(scores) FROM {{scored_class_rows}}
)
SELECT
    kind, run, learner, fold,
    learner || if(kind = 'proba', '_submit_proba_', '_submit_') || printf('%03d', run)
        || if(fold = 0, '', '_' || fold) || if(kind = 'reg', '_reg.csv', '.csv') AS file_name,
    count(*) AS row_count,
    count(DISTINCT car_id) AS car_count,
    sum(amount) AS total
FROM lines
GROUP BY kind, run, learner, fold
