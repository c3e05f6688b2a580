"""Submission files: one CSV output per kind, run, learner and fold.

Outputs are named `{learner}_submit[_proba]_{run}[_{fold}][_reg].csv`. Fold 0 denotes a full run
and is omitted. Each output is written as a partition directory of part files, `file={name}`.
The reader also accepts plain files and directories without the `file=` prefix.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.runtime import small_table
from foldspar.sources.csv_files import DIALECT, needs_multiline
from foldspar.sources.files import HadoopPath

SOURCE_KEYS = ("run", "learner", "fold")
SOURCE_DDL = "run bigint, learner string, fold int"

# File name (infix, suffix) per output kind, placed after "submit" and before ".csv" respectively.
_AFFIXES = {"reg": ("", "_reg"), "label": ("", ""), "proba": ("_proba", "")}
_FILE_NAME_PATTERN = re.compile(
    r"(?:file=)?(?P<learner>.*)_submit(?P<proba>_proba)?_(?P<run>-?[0-9]+)"
    r"(?:_(?P<fold>-?[0-9]+))?(?:_local)?(?P<reg>_reg)?\.csv",
    re.DOTALL,
)

_READ_OPTIONS = {
    **DIALECT,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "recursiveFileLookup": True,
    # Use a sentinel that never occurs, so only unquoted empty fields are null; "" stays a string.
    "nullValue": "\0",
}


class Submission(NamedTuple):
    """A submission's identifiers and the name of its file or directory (`entry`)."""

    kind: str
    run: int
    learner: str
    fold: int
    entry: str


def parse_name(entry: str) -> Submission | None:
    """Parse a submission file name, or return None if it does not match the naming pattern."""
    match = _FILE_NAME_PATTERN.fullmatch(entry)
    if not match:
        return None
    kind = "proba" if match["proba"] else "reg" if match["reg"] else "label"
    learner = re.sub(
        r"(~[0-9A-F]{2})+",
        lambda escaped: unquote(escaped[0].replace("~", "%")),
        match["learner"],
    )
    return Submission(kind, int(match["run"]), learner, int(match["fold"] or 0), entry)


def file_name(kind: str, learner: Column | str = "learner") -> Column:
    """Build each row's output file name from its `run`, `learner` and `fold`."""
    infix, suffix = _AFFIXES[kind]
    # Equivalent to `format_string`, which is too slow to run on every row.
    run = F.expr(
        """CASE WHEN run > 99 THEN string(run) WHEN run >= 0 THEN lpad(string(run), 3, '0')
        ELSE format_string('%03d', run) END"""
    )
    fold = F.expr("if(fold = 0, '', concat('_', fold))")
    return F.concat(
        learner, F.lit(f"_submit{infix}_"), run, fold, F.lit(f"{suffix}.csv")
    )


def _escaped_learner() -> Column:
    """Percent-encode `learner` with `~` instead of `%`, so Spark and URIs do not re-escape it."""
    encoded = "replace(replace(url_encode(learner), '+', '%20'), '*', '%2A')"
    return F.expr(f"replace({encoded}, '%', '~')")


class SubmissionFolder:
    """A directory of submission files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = HadoopPath(spark, path)

    def write(self, df: DataFrame, kind: str, **source_values: int | str) -> None:
        """Write one output per run, learner and fold of `df`, containing its remaining columns.

        `source_values` supplies constants for any of the three keys missing from `df`. Only
        outputs with the same name are overwritten. Large outputs are written by multiple tasks.
        """
        output_df = df.withColumns(
            {name: F.lit(value) for name, value in source_values.items()}
        )
        output_df = output_df.withColumn(
            "file", file_name(kind, _escaped_learner())
        ).drop(*SOURCE_KEYS)
        writer = (
            output_df.hint("rebalance", "file")
            .write.partitionBy("file")
            .mode("overwrite")
        )
        writer.options(partitionOverwriteMode="dynamic", **DIALECT).csv(
            self.folder.path
        )

    def list(self, kind: str | None = None) -> Sequence[Submission]:
        """List the submissions in the directory, optionally filtered by kind."""
        submissions = filter(None, map(parse_name, self.folder.names()))
        return [
            submission for submission in submissions if kind in (None, submission.kind)
        ]

    def find(self, keys: Iterable[tuple[str, int, str, int]]) -> Sequence[Submission]:
        """Look up submissions by (kind, run, learner, fold), raising if any are missing."""
        keys = [tuple(key) for key in keys]
        submissions_by_key = {submission[:4]: submission for submission in self.list()}
        missing = [key for key in keys if key not in submissions_by_key]
        if missing:
            raise FileNotFoundError(
                f"{self.folder.path} has no submission for (kind, run, learner, fold) {missing}."
            )
        return [submissions_by_key[key] for key in dict.fromkeys(keys)]

    def of_folds(
        self, kind: str, run: int, learner: str, folds: Iterable[int]
    ) -> Sequence[Submission]:
        """Return the submissions for the given folds of one run and learner."""
        return self.find((kind, run, learner, fold) for fold in folds)

    def named(self, names: Iterable[str]) -> Sequence[Submission]:
        """Look up submissions by file name."""
        parsed = {name: parse_name(name) for name in names}
        invalid_names = [
            name for name, submission in parsed.items() if submission is None
        ]
        if invalid_names:
            raise ValueError(f"Not submission file names: {invalid_names}")
        return self.find(submission[:4] for submission in parsed.values())

    def of_runs(
        self, kind: str, excluded_folds_by_run: Mapping[int, Collection[int]]
    ) -> Sequence[Submission]:
        """Return the per-fold submissions of each run in the mapping, except its excluded folds."""
        submissions = [
            s for s in self.list(kind) if s.run in excluded_folds_by_run and s.fold != 0
        ]
        missing = sorted(
            set(excluded_folds_by_run) - {submission.run for submission in submissions}
        )
        if missing:
            raise FileNotFoundError(
                f"{self.folder.path} has no {kind} files of runs {missing}."
            )
        return [s for s in submissions if s.fold not in excluded_folds_by_run[s.run]]

    def _path(self, submission: Submission) -> str:
        return f"{self.folder.path}/{_escape_glob(submission.entry)}"

    def header(self, submission: Submission) -> Sequence[str]:
        """Return a submission's column names."""
        reader = self.spark.read.options(**_READ_OPTIONS, multiLine=True)
        return reader.csv(self._path(submission)).columns

    def read(self, submissions: Sequence[Submission], ddl: str) -> DataFrame:
        """Read submissions as one DataFrame with the `ddl` columns, `run`, `learner` and `fold`."""
        if not submissions:
            return small_table(self.spark, [], f"{ddl}, {SOURCE_DDL}")
        paths = [self._path(submission) for submission in submissions]
        reader = self.spark.read.schema(ddl).options(**_READ_OPTIONS)
        df = reader.csv(paths, multiLine=needs_multiline(self.spark, paths))
        source_rows = [
            (s.run, s.learner, s.fold, (self.folder / s.entry).uri())
            for s in submissions
        ]
        sources_df = small_table(self.spark, source_rows, f"{SOURCE_DDL}, _uri string")
        depth = self.folder.uri().count("/") + 2
        df = df.withColumn("_uri", F.substring_index("_metadata.file_path", "/", depth))
        return df.join(sources_df, "_uri").drop("_uri")


def _escape_glob(name: str) -> str:
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", name)
