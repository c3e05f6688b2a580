WITH sums AS (
    SELECT
        run, car_id, classes, count(*) AS sources,
        [
            sum(scores[1]), sum(scores[2]), sum(scores[3]), sum(scores[4]), sum(scores[5]),
            sum(scores[6])
        ] AS totals
    FROM {{scored_class_rows}} GROUP BY run, car_id, classes
)
SELECT
    run, car_id, sources,
    totals[1] AS battery_total,
    totals[2] AS brakes_total,
    totals[3] AS cooling_total,
    totals[4] AS gearbox_total,
    totals[5] AS ignition_total,
    totals[6] AS steering_total,
    classes[list_position([round(t, 9) FOR t IN totals], round(list_max(totals), 9))]
        AS target_class
FROM sums
