SELECT row_number() OVER (ORDER BY group_key) - 1 AS int_model, *
FROM (
    SELECT
        coalesce(model || fuel_type, 'nan') AS group_key,
        count(*) AS car_count,
        min(target_reg) AS target_min,
        sum(target_reg) AS target_sum,
        avg(target_reg) AS target_mean
    FROM car_train GROUP BY 1
)
