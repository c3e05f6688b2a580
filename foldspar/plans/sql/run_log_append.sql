WITH folds AS (
    SELECT
        (SELECT coalesce(max(num), 0) FROM {{run_log_scan}})
            + dense_rank() OVER (ORDER BY run) AS num,
        learner AS mdl, fold, run, scored, rmse, mae
    FROM {{regression_metrics}} WHERE fold > 0
)
SELECT * FROM folds
UNION ALL
SELECT num, mdl, 0, run, sum(scored)::BIGINT, avg(rmse), avg(mae) FROM folds GROUP BY num, mdl, run
