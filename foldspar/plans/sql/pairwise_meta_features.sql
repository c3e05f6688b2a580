WITH wide AS (
    SELECT
        run,
        car_id,
        max(value) FILTER (learner = 'cb') AS target_cb,
        max(value) FILTER (learner = 'et') AS target_et,
        max(value) FILTER (learner = 'lg') AS target_lg,
        max(value) FILTER (learner = 'rf') AS target_rf,
        max(value) FILTER (learner = 'xb') AS target_xb
    FROM {{learner_values}} WHERE learner IN ('cb', 'et', 'lg', 'rf', 'xb')
    GROUP BY run, car_id
)
SELECT
    *,
    target_cb - COLUMNS('^target_(.*)') AS "cb_dif_\1",
    target_et - COLUMNS('^target_(.*)') AS "et_dif_\1",
    target_lg - COLUMNS('^target_(.*)') AS "lg_dif_\1",
    target_rf - COLUMNS('^target_(.*)') AS "rf_dif_\1",
    target_xb - COLUMNS('^target_(.*)') AS "xb_dif_\1",
    target_cb / if(abs(COLUMNS('^target_(.*)')) > 1e-9, COLUMNS('^target_(.*)'), NULL)
        AS "cb_div_\1",
    target_et / if(abs(COLUMNS('^target_(.*)')) > 1e-9, COLUMNS('^target_(.*)'), NULL)
        AS "et_div_\1",
    target_lg / if(abs(COLUMNS('^target_(.*)')) > 1e-9, COLUMNS('^target_(.*)'), NULL)
        AS "lg_div_\1",
    target_rf / if(abs(COLUMNS('^target_(.*)')) > 1e-9, COLUMNS('^target_(.*)'), NULL)
        AS "rf_div_\1",
    target_xb / if(abs(COLUMNS('^target_(.*)')) > 1e-9, COLUMNS('^target_(.*)'), NULL)
        AS "xb_div_\1"
FROM wide
