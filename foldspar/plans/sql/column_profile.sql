WITH counts AS (
    UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM rides_info)
    ON COLUMNS(*) INTO NAME column_name VALUE n
)
SELECT column_name, n[1] AS row_count, n[1] - n[2] AS null_count, n[3] AS distinct_count
FROM counts
