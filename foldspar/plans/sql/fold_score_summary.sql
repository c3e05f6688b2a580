SELECT log_name, num, mdl, count(*)::INT AS folds, avg(COLUMNS('_score$|^auc_|^f1_'))
FROM (
    SELECT * FROM {{run_log_scan}} WHERE fold != 0
    QUALIFY record_no = max(record_no) OVER (PARTITION BY log_name, num, mdl, fold)
)
GROUP BY log_name, num, mdl
