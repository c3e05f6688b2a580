"""Jobs that write, read and merge the per-fold submission files of stored runs."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.functions.rules import clip_negative
from foldspar.functions.scores import has_score
from foldspar.operators.blend import average_sources
from foldspar.operators.columns import numeric_columns
from foldspar.operators.joins import union_tables
from foldspar.runtime import (
    checkpoint,
    collect_bounded,
    map_concurrently,
    run_concurrently,
    small_table,
)
from foldspar.sources.submissions import (
    SOURCE_KEYS,
    SOURCE_DDL,
    SubmissionFolder,
    file_name,
)
from foldspar.sources.tables import CLASS_SCORE_COLUMNS
from foldspar.sources.workspace import Workspace

__all__ = [
    "load_regression_submissions",
    "merge_fold_submissions",
    "merge_runs_excluding_folds",
    "write_submission_files",
]


def write_submission_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write regression predictions, labels and class scores to files per run, learner and fold.

    Clips negative regression predictions to 0. Returns a manifest with counts and totals read
    back from the written files.
    """
    ws = Workspace(spark, data_dir, "write_submission_files", out_dir)
    reg_preds = ws.input("reg_predictions")
    class_preds = ws.input("class_predictions")
    score_columns = [
        F.col(column).alias(name) for name, column in CLASS_SCORE_COLUMNS.items()
    ]
    outputs = {
        "reg": (reg_preds, [clip_negative(F.col("prediction")).alias("target_reg")]),
        "label": (
            class_preds.filter("label IS NOT NULL"),
            [F.col("label").alias("target_class")],
        ),
        "proba": (
            class_preds.filter(has_score(list(CLASS_SCORE_COLUMNS.values()))),
            score_columns,
        ),
    }

    def write_output(kind: str) -> DataFrame:
        predictions, value_columns = outputs[kind]
        df = predictions.select(*SOURCE_KEYS, "car_id", *value_columns)
        folder = ws.submissions
        folder.write(df, kind)
        files = folder.find((kind, *source) for source in _collect_sources(df))
        return _file_totals(
            folder.read(files, df.drop(*SOURCE_KEYS).schema.toDDL()), kind
        )

    return union_tables(map_concurrently(spark, write_output, outputs))


def _collect_sources(predictions: DataFrame) -> list[tuple[int, str, int]]:
    sources = collect_bounded(
        predictions.select(*SOURCE_KEYS).distinct(), "submission files"
    )
    return sorted(map(tuple, sources))


def _file_totals(df: DataFrame, kind: str) -> DataFrame:
    row_sum = " + ".join(
        ["0D", *(f"coalesce({c}, 0D)" for c in numeric_columns(df, SOURCE_KEYS))]
    )
    totals = df.groupBy(*SOURCE_KEYS).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT car_id) AS car_count"),
        F.expr(f"sum({row_sum}) AS total"),
    )
    id_columns = [
        F.lit(kind).alias("kind"),
        *SOURCE_KEYS,
        file_name(kind).alias("file_name"),
    ]
    return totals.select(*id_columns, "row_count", "car_count", "total")


def load_regression_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Read all regression files in a submission folder into one long-format DataFrame."""
    submissions = SubmissionFolder(spark, folder)
    df = submissions.read(submissions.list("reg"), "car_id string, target_reg double")
    return df.select("car_id", *SOURCE_KEYS, "target_reg")


def merge_fold_submissions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, folds: int = 5
) -> DataFrame:
    """Average predictions across folds per run and learner, for cars present in every fold.

    Writes one submission per run and learner, and reports those missing a fold in `incomplete`.
    """
    ws = Workspace(spark, data_dir, "merge_fold_submissions", out_dir)
    predictions = ws.input("reg_predictions")
    fold_filter = f"fold BETWEEN 1 AND {folds}"

    def merge_folds() -> DataFrame:
        keys = ["run", "learner", "car_id"]
        means = average_sources(predictions.filter(fold_filter), keys, ["fold"], folds)
        merged = checkpoint(means.toDF(*keys, "target_reg", "folds_used"))
        ws.submissions.write(merged.drop("folds_used"), "reg", fold=0)
        return merged

    def report_missing_folds() -> None:
        missing_expr = f"array_except(sequence(1, {folds}), collect_set(fold) FILTER (WHERE {fold_filter}))"
        sources = predictions.select(*SOURCE_KEYS).distinct()
        report = sources.groupBy("run", "learner").agg(
            F.expr(missing_expr).alias("missing_folds")
        )
        ws.save("incomplete", report.filter("size(missing_folds) > 0"))

    return run_concurrently(spark, merge_folds, report_missing_folds)[0]


def merge_runs_excluding_folds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    runs: Mapping[int, Collection[int]] | None = None,
) -> DataFrame:
    """Average the fold files of several runs, for cars present in every selected file.

    `runs` maps each run being merged to its excluded folds. By default all runs are merged,
    excluding fold 2 of the first run and folds 1 and 4 of the last. Writes the submission and
    saves the list of its input files as `sources`.
    """
    ws = Workspace(spark, data_dir, "merge_runs_excluding_folds", out_dir)
    predictions = ws.input("reg_predictions")
    available = _collect_sources(predictions)
    if runs is None:
        runs = {run: set() for run, _, _ in available}
        if runs:
            runs[min(runs)] |= {2}
            runs[max(runs)] |= {1, 4}
    elif unknown_runs := set(runs) - {run for run, _, _ in available}:
        raise ValueError(f"There are no predictions of runs {sorted(unknown_runs)}.")
    selected = [
        (run, learner, fold)
        for run, learner, fold in available
        if run in runs and fold not in runs[run]
    ]
    sources = small_table(spark, selected, SOURCE_DDL)
    selected_preds = predictions.join(sources, list(SOURCE_KEYS), "left_semi")
    merged = average_sources(selected_preds, ["car_id"], SOURCE_KEYS, len(selected))
    merged = checkpoint(merged.withColumnRenamed("prediction", "target_reg"))
    submission_key = {"run": max(runs, default=0), "learner": "merged", "fold": 0}
    run_concurrently(
        spark,
        lambda: ws.submissions.write(
            merged.drop("sources_used"), "reg", **submission_key
        ),
        lambda: ws.save("sources", sources),
    )
    return merged
