SELECT
    user_id,
    age,
    if(age IS NULL, NULL, len([e FOR e IN [18, 25, 35, 45, 55, 65] IF e < age]))::INT AS bucket,
    if(age IS NULL, NULL, [(b = bucket)::INT FOR b IN range(7)]) AS indicators
FROM driver_info
