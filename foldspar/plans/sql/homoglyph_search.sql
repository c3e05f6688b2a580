SELECT * FROM fix_info WHERE regexp_matches(car_id, '[KkКк][AaАа]')
