WITH cells AS (
    SELECT * FROM {{starter_number_values}} WHERE column_name != 'target_reg'
), fitted AS (
    SELECT place, median(x) AS fill, min(x) AS low, max(x) - min(x) AS width
    FROM cells WHERE target_class IS NOT NULL GROUP BY place HAVING count(x) > 0
), scaled AS (
    SELECT cells.*, (coalesce(x, fill) - low) / if(width = 0, 1, width) AS z
    FROM cells JOIN fitted USING (place)
), centred AS (
    SELECT
        *,
        avg(z) OVER (PARTITION BY place) AS overall,
        avg(z) OVER (PARTITION BY place, target_class) AS own
    FROM scaled WHERE target_class IS NOT NULL
), best AS (
    SELECT place FROM centred GROUP BY place
    ORDER BY round(
        sum((own - overall) ** 2) / nullif(count(DISTINCT target_class) - 1, 0)
            * (count(*) - count(DISTINCT target_class)) / nullif(round(sum((z - own) ** 2), 20), 0),
        9
    ) DESC NULLS LAST, place
    LIMIT 5
), numbers AS (
    SELECT car_id, list(column_name ORDER BY place) AS selected, list(z ORDER BY place) AS z
    FROM scaled JOIN best USING (place) GROUP BY car_id
), categories AS (
    SELECT
        list_sort(list(DISTINCT ifnull(model, 'Unknown'))) AS models,
        list_sort(list(DISTINCT ifnull(car_type, 'Unknown'))) AS car_types,
        list_sort(list(DISTINCT ifnull(fuel_type, 'Unknown'))) AS fuel_types
    FROM starter_cars WHERE target_class IS NOT NULL
)
SELECT
    car_id,
    ifnull(selected, []) AS selected,
    z[1] AS f1, z[2] AS f2, z[3] AS f3, z[4] AS f4, z[5] AS f5,
    list_concat(
        [(v = ifnull(model, 'Unknown'))::INT FOR v IN c.models],
        [(v = ifnull(car_type, 'Unknown'))::INT FOR v IN c.car_types],
        [(v = ifnull(fuel_type, 'Unknown'))::INT FOR v IN c.fuel_types]
    ) AS flags
FROM (SELECT *, (SELECT categories FROM categories) AS c FROM starter_cars)
LEFT JOIN numbers USING (car_id)
