"""Merge folders of per-fold submission files into final submissions."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.functions.names import quote
from foldspar.functions.scores import argmax_label, quantize_score
from foldspar.operators.blend import with_inverse_error_weights, weighted_sum
from foldspar.operators.joins import union_tables
from foldspar.runtime import map_concurrently, measured, small_table
from foldspar.sources.submissions import Submission, SubmissionFolder
from foldspar.sources.workspace import Workspace

__all__ = ["merge_submissions"]

# Merge method -> (input file kind, output file kind, output column).
_METHODS = {
    "mean": ("reg", "reg", "target_reg"),
    "hard": ("label", "label", "target_class"),
    "soft": ("proba", "label", "target_class"),
    "weighted": (None, "reg", "target_reg"),
}
_MEMBER_KEYS = ["run", "learner"]
_RESULT_DDL = """method string, run bigint, learner string, car_id string, target_reg double,
    target_class string"""


def _select_submissions(
    folder: SubmissionFolder,
    folds: Mapping[int, Collection[int]] | None = None,
    names: Sequence[str] | None = None,
    excluded: Mapping[int, Collection[int]] | None = None,
) -> list[Submission]:
    available = folder.list()
    if folds is None and names is None and excluded is None:
        with_folds = {file[:3] for file in available if file.fold}
        return list(
            folder.find(f[:4] for f in available if f.fold or f[:3] not in with_folds)
        )
    if unknown := {*(folds or ()), *(excluded or ())} - {
        file.run for file in available
    }:
        raise FileNotFoundError(
            f"{folder.folder.path} has no files of runs {sorted(unknown)}."
        )
    selected = list(folder.named(names or ()))
    for kind, run, learner in sorted(
        {file[:3] for file in available if file.run in (folds or ())}
    ):
        selected += folder.of_folds(kind, run, learner, folds[run])
    for kind, run in sorted(
        {file[:2] for file in available if file.run in (excluded or ())}
    ):
        selected += folder.of_runs(kind, {run: excluded[run]})
    return list(folder.find(file[:4] for file in selected))


def _aggregate_common_cars(
    df: DataFrame, files: Sequence[Submission], method: str, agg_expr: Column
) -> DataFrame:
    """Aggregate by run, learner and car, keeping cars in every file for that run and learner."""
    counts = [
        (*member, count)
        for member, count in Counter(file[1:3] for file in files).items()
    ]
    expected = small_table(
        df.sparkSession, counts, "run bigint, learner string, files int"
    )
    merged = df.groupBy(*_MEMBER_KEYS, "car_id").agg(
        F.size(F.collect_set("fold")).alias("files"),
        agg_expr.alias(_METHODS[method][2]),
    )
    complete = merged.join(expected, expected.columns, "left_semi")
    return complete.drop("files").withColumn("method", F.lit(method))


def _soft_votes(
    folder: SubmissionFolder, files: Sequence[Submission]
) -> list[DataFrame]:
    """Compute each learner's soft vote, batching reads of files with the same class columns."""
    samples = {file[1:3]: file for file in files}
    headers = dict(
        zip(samples, map_concurrently(folder.spark, folder.header, samples.values()))
    )
    files_by_classes = defaultdict(list)
    for file in files:
        files_by_classes[tuple(headers[file[1:3]][1:])].append(file)

    def compute_vote(
        columns: Sequence[str], group_files: Sequence[Submission]
    ) -> DataFrame:
        scores_ddl = ", ".join(f"{quote(column)} double" for column in columns)
        df = folder.read(group_files, f"car_id string, {scores_ddl}")
        classes = dict(
            sorted((column.removesuffix("_proba"), column) for column in columns)
        )
        totals = [
            quantize_score(F.expr(f"coalesce(sum({quote(c)}), 0D)"))
            for c in classes.values()
        ]
        merged = _aggregate_common_cars(df, group_files, "soft", F.array(*totals))
        return merged.withColumn(
            "target_class", argmax_label(F.col("target_class"), list(classes))
        )

    return [compute_vote(*group) for group in files_by_classes.items()]


def _merge_submissions(
    folder: SubmissionFolder, files: Sequence[Submission]
) -> list[DataFrame]:
    reg_files, label_files, proba_files = (
        [file for file in files if file.kind == _METHODS[method][0]]
        for method in ("mean", "hard", "soft")
    )
    days = folder.read(reg_files, "car_id string, target_reg double")
    per_file = days.groupBy(*_MEMBER_KEYS, "car_id", "fold").agg(
        F.avg("target_reg").alias("days")
    )
    votes = folder.read(label_files, "car_id string, target_class string")
    return [
        _aggregate_common_cars(per_file, reg_files, "mean", F.avg("days")),
        _aggregate_common_cars(
            votes, label_files, "hard", F.mode("target_class", deterministic=True)
        ),
        *_soft_votes(folder, proba_files),
    ]


def _blend_learners(
    workspace: Workspace, means: DataFrame, errors: Mapping[str, float]
) -> DataFrame:
    errors_df = small_table(
        workspace.spark, errors.items(), "learner string, rmse double"
    )
    members = means.select(*_MEMBER_KEYS).distinct().join(errors_df, "learner")
    weights = workspace.save("weights", with_inverse_error_weights(members, by=["run"]))
    return weighted_sum(
        means.withColumnRenamed("target_reg", "prediction"),
        weights,
        ["run", "car_id"],
        _MEMBER_KEYS,
    ).selectExpr(
        "'weighted' method",
        "run",
        "'bld' learner",
        "car_id",
        "coalesce(prediction, 0D) target_reg",
    )


def merge_submissions(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    errors: Mapping[str, float] | None = None,
    folds: Mapping[int, Collection[int]] | None = None,
    names: Sequence[str] | None = None,
    excluded: Mapping[int, Collection[int]] | None = None,
    more_folders: Sequence[str] = (),
) -> DataFrame:
    """Merge fold files per run and learner, and blend the learners listed in `errors`.

    Regression predictions are merged by 'mean', labels by 'hard' vote and class scores by 'soft'
    vote, keeping only cars present in every file. The 'weighted' blend (learner 'bld') combines a
    run's means using inverse-error weights; missing values contribute zero.

    Select files by per-run `folds`, by `names`, or by run with `excluded` folds omitted. A missing
    file raises an error. By default, and always for `more_folders`, all fold files are used,
    falling back to a learner's merged file if it has none. Saves the `weights` table and writes
    each method's submissions to a folder named after the method.
    """
    workspace = Workspace(spark, folder, "merge_submissions", out_dir)
    primary, *others = (
        SubmissionFolder(spark, path) for path in [folder, *more_folders]
    )
    selected = {primary: _select_submissions(primary, folds, names, excluded)} | {
        f: _select_submissions(f) for f in others
    }
    members = Counter(
        member for files in selected.values() for member in {f[:3] for f in files}
    )
    if duplicates := [member for member, count in members.items() if count > 1]:
        raise ValueError(
            f"Several folders have files of (kind, run, learner) {sorted(duplicates)}."
        )
    dfs = [
        df
        for source, files in selected.items()
        for df in _merge_submissions(source, files)
    ]
    merged = measured(
        union_tables([small_table(spark, [], _RESULT_DDL), *dfs], fill_missing=True)
    )
    blended = measured(
        _blend_learners(workspace, merged.filter("method = 'mean'"), errors or {})
    )
    result = union_tables([merged, blended], fill_missing=True)

    def write_submissions(method: str) -> None:
        _, kind, column = _METHODS[method]
        method_df = result.filter(F.col("method") == method).select(
            *_MEMBER_KEYS, "car_id", column
        )
        SubmissionFolder(spark, workspace.path(method)).write(method_df, kind, fold=0)

    map_concurrently(spark, write_submissions, _METHODS)
    return result
