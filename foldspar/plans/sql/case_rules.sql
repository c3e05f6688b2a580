SELECT
    car_id,
    CASE
        WHEN model = 'Korvane' AND car_rating > 3 THEN 1
        WHEN model = 'Korvane' AND fuel_type = 'petrol' THEN 2
        WHEN model = 'Korvane' THEN 3
        WHEN year_to_start IN (2015, 2016, 2017) OR car_rating > 4 THEN 4
        ELSE 5
    END AS rule_no,
    [0, 1, NULL, round_even(car_rating - 4.5, 3) * 10, 3][rule_no] AS score
FROM starter_cars
