WITH cells AS (
    SELECT
        column_name, target_class, x,
        avg(x) OVER (PARTITION BY column_name) AS overall,
        avg(x) OVER class AS own,
        min(x) OVER class < max(x) OVER class AS varies
    FROM {{ride_measure_values}} JOIN car_train USING (car_id)
    WINDOW class AS (PARTITION BY column_name, target_class)
), scores AS (
    SELECT
        column_name AS feature,
        count(x) AS value_count,
        (count(DISTINCT target_class) FILTER (x IS NOT NULL))::INT AS class_count,
        CASE WHEN class_count > 1 AND bool_or(varies) THEN
            sum((own - overall) ** 2) FILTER (x IS NOT NULL) / (class_count - 1)
                / (sum((x - own) ** 2) / (value_count - class_count))
        END AS f_score
    FROM cells GROUP BY column_name
)
SELECT
    *,
    (row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature))::INT AS place,
    place <= 5 AS selected
FROM scores
