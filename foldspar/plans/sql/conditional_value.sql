SELECT car_id, CASE
    WHEN year_to_start < 2015 AND car_type = 'business' THEN car_id
    WHEN car_rating > 3 AND model IN ('Avenko Lira', 'Brumio Tor', 'Dovrin Pico', 'Estavo Nim')
        THEN car_id
    ELSE '-1'
END AS result
FROM starter_cars
