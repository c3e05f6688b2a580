WITH parts AS (
    SELECT
        *,
        regexp_extract_all(fix_date, '0*([0-9]+)', 1) AS n,
        try_cast(n[1] AS INT) AS y,
        try_cast(n[2] AS INT) AS m,
        try_cast(n[3] AS INT) AS d
    FROM fix_info
)
SELECT
    car_id,
    worker_id,
    fix_date,
    lpad(n[1], greatest(length(n[1]), 4)::INT, '0') || '-'
        || lpad(n[2], greatest(length(n[2]), 2)::INT, '0') || '-'
        || lpad(n[3], greatest(length(n[3]), 2)::INT, '0') AS date_text,
    date_text || ' ' || lpad(n[4], greatest(length(n[4]), 2)::INT, '0')
        || ':' || lpad(n[5], greatest(length(n[5]), 2)::INT, '0') AS minute_text,
    CASE WHEN y BETWEEN 1 AND 9999 AND m BETWEEN 1 AND 12 AND d BETWEEN 1 AND 31
        THEN make_date(y, m, least(d, day(last_day(make_date(y, m, 1)))))
    END AS repaired_date
FROM parts
