WITH sums AS (
    SELECT
        run, car_id, learner,
        [
            sum(scores[1]), sum(scores[2]), sum(scores[3]), sum(scores[4]), sum(scores[5]),
            sum(scores[6])
        ] AS totals
    FROM {{scored_class_rows}} GROUP BY run, car_id, learner
), votes AS (
    SELECT *, list_position([round(t, 9) FOR t IN totals], round(list_max(totals), 9)) AS vote
    FROM sums
)
SELECT
    run, car_id, count(*)::INT AS voters,
    avg((vote = 1)::INT) AS battery_share,
    avg((vote = 2)::INT) AS brakes_share,
    avg((vote = 3)::INT) AS cooling_share,
    avg((vote = 4)::INT) AS gearbox_share,
    avg((vote = 5)::INT) AS ignition_share,
    avg((vote = 6)::INT) AS steering_share
FROM votes
GROUP BY run, car_id
