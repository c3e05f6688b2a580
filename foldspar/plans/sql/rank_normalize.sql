SELECT
    *,
    CASE WHEN prediction IS NOT NULL THEN
        rank() OVER (PARTITION BY run, learner ORDER BY prediction NULLS LAST)
            + (count(*) OVER (PARTITION BY run, learner, prediction) - 1) / 2
    END AS average_rank,
    average_rank / count(prediction) OVER (PARTITION BY run, learner) AS pct_rank,
    average_rank / count(DISTINCT prediction) OVER (PARTITION BY run, learner) AS distinct_rank
FROM reg_predictions
