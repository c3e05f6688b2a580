SELECT
    run, learner, fold,
    count(*) AS scored,
    avg(-ln(least(greatest(p, 1e-15), 1))) AS log_loss,
    exp(log_loss) AS perplexity
FROM (
    SELECT *, if(list_sum(scores) > 0, scores[truth] / list_sum(scores), 0) AS p
    FROM {{scores_with_truth}}
)
GROUP BY run, learner, fold
