WITH logs AS (
    SELECT log_name, string_split(replace(content, ',' || chr(10), ','), chr(10)) AS lines
    FROM run_logs
), fields AS (
    SELECT log_name, unnest(range(len(lines))) AS line_no, string_split(unnest(lines), ';') AS f
    FROM logs
), records AS (
    SELECT *, [if(regexp_full_match(x, '-?[0-9]+([.][0-9]+)?'), x, NULL)::DOUBLE FOR x IN f] AS n
    FROM fields
    WHERE len(f) = 15
        AND regexp_full_match(f[1], '[0-9]{1,9}') AND regexp_full_match(f[3], '[0-9]{1,9}')
)
SELECT
    log_name,
    (row_number() OVER (PARTITION BY log_name ORDER BY line_no))::INT AS record_no,
    f[1]::INT AS num,
    f[2] AS mdl,
    f[3]::INT AS fold,
    n[4] AS mdl_score,
    n[5] AS auc_macro,
    n[6] AS auc_micro,
    n[7] AS auc_wght,
    n[8] AS f1_macro,
    n[9] AS f1_micro,
    n[10] AS f1_wght,
    n[11] AS tst_score,
    f[12] AS model_columns,
    f[13] AS exclude_columns,
    f[14] AS cat_columns,
    f[15] AS comment
FROM records
