WITH cells AS (
    SELECT run, learner, fold, truth, unnest(range(1, 7)) AS class, unnest(scores) AS score
    FROM {{scores_with_truth}}
), ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY run, learner, fold, pool ORDER BY score)
            + (count(*) OVER (PARTITION BY run, learner, fold, pool, score) - 1) / 2 AS place
    FROM (SELECT *, unnest([class, 0]) AS pool FROM cells)
), pools AS (
    SELECT
        run, learner, fold, pool,
        count(*) FILTER (class = truth) AS p,
        (sum(place) FILTER (class = truth) - p * (p + 1) / 2) / nullif(p * (count(*) - p), 0) AS auc
    FROM ranked GROUP BY run, learner, fold, pool
)
SELECT
    run, learner, fold,
    max(p) FILTER (pool = 0) AS scored,
    avg(auc) FILTER (pool > 0) AS auc_macro,
    sum(auc * p) FILTER (pool > 0) / sum(p) FILTER (pool > 0 AND auc IS NOT NULL) AS auc_weighted,
    max(auc) FILTER (pool = 0) AS auc_micro
FROM pools
GROUP BY run, learner, fold
