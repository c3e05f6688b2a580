"""Jobs that parse experiment logs and append completed runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.ml.encoders import LabelEncoder
from foldspar.plans.scoring import regression_metrics
from foldspar.runtime import measured, run_concurrently
from foldspar.sources.run_log import (
    SCORE_FIELDS,
    damaged_lines,
    max_run_numbers,
    parse_records,
    read_log_files,
    with_summary_fold,
)
from foldspar.sources.tables import read_table
from foldspar.sources.workspace import Workspace

__all__ = ["fold_score_summary", "run_log_append", "run_log_scan"]


def run_log_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Parse the `run_logs` table, or the log files in `log_dir`, into typed records.

    Saves malformed lines as `damaged_lines` and each log's maximum run number as `highest_numbers`.
    """
    ws = Workspace(spark, data_dir, "run_log_scan", out_dir)
    logs = read_log_files(spark, log_dir) if log_dir else ws.input("run_logs")
    run_concurrently(
        spark,
        lambda: ws.save("damaged_lines", damaged_lines(logs)),
        lambda: ws.save("highest_numbers", max_run_numbers(logs)),
    )
    return parse_records(logs)


def fold_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each logged experiment's scores across folds, using the latest record per fold."""
    experiment_keys = ["log_name", "num", "mdl"]
    records = parse_records(read_table(spark, data_dir, "run_logs")).filter("fold != 0")
    latest_exprs = [
        F.expr(f"max_by({score}, record_no) AS {score}") for score in SCORE_FIELDS
    ]
    mean_exprs = [F.expr(f"avg({score}) AS {score}") for score in SCORE_FIELDS]
    fold_scores = records.groupBy(*experiment_keys, "fold").agg(*latest_exprs)
    return fold_scores.groupBy(*experiment_keys).agg(
        F.expr("int(count(*)) AS folds"), *mean_exprs
    )


def run_log_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Log the stored regression runs with the next available numbers and return their records.

    Writes one record per learner and fold, plus a summary as fold 0. Logged runs keep their
    numbers and records, so later calls append only new runs, learners and folds.
    """
    ws = Workspace(spark, data_dir, "run_log_append", out_dir)
    log, metrics = ws.run_log, ["rmse", "mae"]
    scores, max_file_num, max_table_num = run_concurrently(
        spark,
        lambda: measured(regression_metrics(spark, data_dir).filter("fold > 0")),
        lambda: max_run_numbers(ws.input("run_logs"))
        .agg(F.max("highest_num"))
        .first()[0],
        log.highest_number,
    )
    keys = ["run", "mdl", "fold"]
    logged = log.entries()
    records = with_summary_fold(
        scores.withColumnRenamed("learner", "mdl"), keys[:2], metrics
    )
    logged_runs = logged.select("run", "num").distinct()
    new_runs = (
        LabelEncoder("run", "num")
        .fit(scores.join(logged_runs, "run", "left_anti"))
        .mapping
    )
    new_runs = new_runs.withColumn(
        "num", F.col("num") + max(max_file_num or 0, max_table_num) + 1
    )
    new_records = records.join(logged, keys, "left_anti").join(
        logged_runs.unionByName(new_runs), "run"
    )
    log.append(new_records, metrics, ws.fingerprint(["reg_predictions", "car_train"]))
    current = log.read().join(records, keys, "left_semi")
    return current.select(
        "num", "mdl", "fold", "run", "scored", *[f"scores.{m}" for m in metrics]
    )
