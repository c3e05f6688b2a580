WITH cells AS (
    SELECT * FROM {{starter_number_values}} WHERE x IS NOT NULL
), spans AS (
    SELECT
        column_name,
        min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
        max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM cells GROUP BY column_name
), counts AS (
    SELECT
        column_name,
        least(floor(30 * (x - lo) / (hi - lo) + 1e-9), 29)::INT AS bin,
        count(*) AS n
    FROM cells JOIN spans USING (column_name) GROUP BY ALL
)
SELECT
    column_name,
    bin,
    lo + bin * (hi - lo) / 30 AS lower_edge,
    lo + (bin + 1) * (hi - lo) / 30 AS upper_edge,
    coalesce(n, 0) AS value_count
FROM (SELECT *, unnest(range(30))::INT AS bin FROM spans)
LEFT JOIN counts USING (column_name, bin)
