WITH scored AS {{scores_with_truth}}, margins AS (
    SELECT
        run, learner, fold, truth,
        least(truth, rival) AS i,
        greatest(truth, rival) AS j,
        round(scores[i] - scores[j], 9) AS margin
    FROM (SELECT *, unnest(range(1, 7)) AS rival FROM scored) WHERE rival != truth
), ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY run, learner, fold, i, j ORDER BY margin)
            + (count(*) OVER (PARTITION BY run, learner, fold, i, j, margin) - 1) / 2 AS place
    FROM margins
), pairs AS (
    SELECT
        run, learner, fold,
        count(*) FILTER (truth = i) AS p,
        (sum(place) FILTER (truth = i) - p * (p + 1) / 2) / nullif(p * (count(*) - p), 0) AS auc
    FROM ranked GROUP BY run, learner, fold, i, j
)
SELECT *
FROM (SELECT run, learner, fold, count(*) AS scored FROM scored GROUP BY ALL)
JOIN (
    SELECT run, learner, fold, count(auc)::INT AS class_pairs, avg(auc) AS auc_mu
    FROM pairs GROUP BY ALL
) USING (run, learner, fold)
