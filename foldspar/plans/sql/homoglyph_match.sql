WITH ids AS (
    SELECT car_id FROM car_train UNION SELECT car_id FROM car_test
), lookalikes AS (
    SELECT translate(upper(car_id), 'АЕКМНОРСТУХВ', 'AEKMHOPCTYXB') AS match_key, min(car_id) AS id
    FROM ids GROUP BY 1
), repairs AS (
    SELECT
        car_id, worker_id, fix_date,
        translate(upper(car_id), 'АЕКМНОРСТУХВ', 'AEKMHOPCTYXB') AS match_key
    FROM fix_info
)
SELECT
    repairs.*,
    coalesce(ids.car_id, id) AS matched_car_id,
    CASE WHEN ids.car_id IS NOT NULL THEN 'exact' WHEN id IS NOT NULL THEN 'lookalike' ELSE 'none'
    END AS match_kind
FROM repairs
LEFT JOIN ids ON ids.car_id = repairs.car_id
LEFT JOIN lookalikes ON lookalikes.match_key = repairs.match_key
