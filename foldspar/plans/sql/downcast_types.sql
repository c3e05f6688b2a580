SELECT
    column_name,
    CASE
        WHEN column_name = 'riders' THEN 'bigint'
        WHEN column_name LIKE 'year%' OR column_name LIKE '%count' THEN 'int'
        ELSE 'double'
    END AS source_type,
    min(x) AS minimum,
    max(x) AS maximum,
    CASE
        WHEN column_name = 'target_reg' OR minimum IS NULL THEN source_type
        WHEN source_type = 'double'
            THEN if(greatest(-minimum, maximum) < 3.4028234663852886e38, 'float', 'double')
        WHEN minimum > -128 AND maximum < 127 THEN 'tinyint'
        WHEN minimum > -32768 AND maximum < 32767 THEN 'smallint'
        WHEN minimum > -2147483648 AND maximum < 2147483647 THEN 'int'
        WHEN minimum > -(2 ** 63) AND maximum < 2 ** 63 THEN 'bigint'
        ELSE source_type
    END AS target_type
FROM {{starter_number_values}}
GROUP BY column_name
