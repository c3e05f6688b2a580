WITH ballots AS (
    SELECT *, row_number() OVER (PARTITION BY run, car_id ORDER BY learner, fold, label) AS turn
    FROM class_predictions WHERE label IS NOT NULL
), tallies AS (
    SELECT
        run, car_id, label,
        count(*) AS n,
        min(turn) AS turn,
        count(*) = max(count(*)) OVER (PARTITION BY run, car_id) AS leads
    FROM ballots GROUP BY run, car_id, label
)
SELECT
    run,
    car_id,
    sum(n)::BIGINT AS votes,
    max(n) AS top_votes,
    (count(*) FILTER (leads))::INT AS tied,
    min(label) FILTER (leads) AS target_class,
    (list(label ORDER BY turn) FILTER (leads))[1] AS first_seen,
    coalesce((list(label ORDER BY turn) FILTER (leads))[2], first_seen) AS second_seen
FROM tallies
GROUP BY run, car_id
