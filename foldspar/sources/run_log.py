"""Experiment logs: semicolon-delimited text files and an append-only table of runs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.functions.names import literal, quote
from foldspar.runtime import small_table
from foldspar.sources.files import HadoopPath
from foldspar.sources.store import AppendTable

# The fields of a text record, in order.
SCORE_FIELDS = (
    "mdl_score",
    "auc_macro",
    "auc_micro",
    "auc_wght",
    "f1_macro",
    "f1_micro",
    "f1_wght",
    "tst_score",
)
TEXT_FIELDS = ("model_columns", "exclude_columns", "cat_columns", "comment")
FIELDS = ("num", "mdl", "fold", *SCORE_FIELDS, *TEXT_FIELDS)

_RECORD_START_PATTERN = r"\A[0-9]{1,9};[^;]*;[0-9]{1,9}\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of log files into one row per file, with `log_name` and `content`."""
    logs = spark.read.text(folder, wholetext=True).selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS log_name",
        "value AS content",
    )
    empty = [
        (name, "")
        for name in HadoopPath(spark, folder).empty_files()
        if name[0] not in "_."
    ]
    return logs.unionByName(
        small_table(spark, empty, "log_name string, content string")
    )


def _split_log_lines() -> Column:
    """Split log content into lines, first rejoining records that wrap after a comma."""
    return F.split(F.replace("content", F.lit(",\n"), F.lit(",")), "\n")


def _is_record(line: Column) -> Column:
    separators = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(";")))
    return (separators == len(FIELDS) - 1) & F.substring_index(line, ";", 3).rlike(
        _RECORD_START_PATTERN
    )


def _cast_field_sql(index: int, name: str) -> str:
    field = f"fields[{index}]"
    if name in SCORE_FIELDS:
        return f"double(if({field} RLIKE {literal(_DECIMAL_PATTERN)}, {field}, NULL)) AS {name}"
    return (
        f"int({field}) AS {name}" if name in ("num", "fold") else f"{field} AS {name}"
    )


def parse_records(logs: DataFrame) -> DataFrame:
    """Parse logs into typed records, numbered from 1 per log. Non-decimal scores become null."""
    valid_lines = F.filter(_split_log_lines(), _is_record)
    lines = logs.select("log_name", F.posexplode(valid_lines).alias("at", "line"))
    records = lines.selectExpr(
        "log_name", "at + 1 AS record_no", "split(line, ';') AS fields"
    )
    return records.selectExpr(
        "log_name", "record_no", *[_cast_field_sql(*f) for f in enumerate(FIELDS)]
    )


def damaged_lines(logs: DataFrame) -> DataFrame:
    """Return malformed lines with their line numbers, ignoring headers and blank lines."""
    lines = logs.select(
        "log_name", F.posexplode(_split_log_lines()).alias("at", "line")
    )
    line = F.col("line")
    is_malformed = ~_is_record(line) & ~F.trim(line).isin("", ";".join(FIELDS))
    return lines.filter(is_malformed).selectExpr(
        "log_name", "at + 1 AS line_no", "line"
    )


def max_run_numbers(logs: DataFrame) -> DataFrame:
    """Return each log's highest run number, or 0 if it has no records."""
    records = F.filter(_split_log_lines(), _is_record)
    numbers = F.transform(
        records, lambda line: F.substring_index(line, ";", 1).cast("int")
    )
    return logs.select(
        "log_name", F.coalesce(F.array_max(numbers), F.lit(0)).alias("highest_num")
    )


def with_summary_fold(
    scores: DataFrame, by: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Add a fold 0 summary row per group with total `scored` and each metric's unweighted mean."""
    summary = scores.groupBy(*by).agg(
        F.lit(0).alias("fold"),
        F.sum("scored").alias("scored"),
        *[F.avg(metric).alias(metric) for metric in metrics],
    )
    return scores.select(*summary.columns).unionByName(summary)


class RunLog:
    """An append-only table of experiment runs."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendTable(spark, path)

    def read(self) -> DataFrame:
        return self.table.read()

    def entries(self) -> DataFrame:
        """Return each record's `num`, `mdl`, `fold` and `run`; empty if the log is missing."""
        empty = small_table(
            self.table.spark, [], "num bigint, mdl string, fold int, run bigint"
        )
        return self.read().select(*empty.columns) if self.table.exists() else empty

    def highest_number(self) -> int:
        """Return the highest run number, or 0 if the log is missing or empty."""
        return (self.table.exists() and self.read().agg(F.max("num")).first()[0]) or 0

    def number_for(self, batch: str | None = None) -> int:
        """Return the run number logged for `batch`, or the next available number."""
        version = batch and self.table.find(batch)
        record = (
            version
            and self.table.spark.read.parquet(version.path).select("num").first()
        )
        return record.num if record else self.highest_number() + 1

    def append(
        self,
        scores: DataFrame,
        metrics: Sequence[str],
        batch: str,
        model_columns: Sequence[str] = (),
        exclude_columns: Sequence[str] = (),
        cat_columns: Sequence[str] = (),
        params: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Append rows with `num`, `mdl`, `fold`, `scored` and `metrics`; return the stored records.

        An optional `run` column (the run's number before logging) is preserved. Appends are
        idempotent: replaying a `batch` writes nothing and returns its original records.
        """

        def string_array_sql(values) -> str:
            return f"CAST(array({', '.join(literal(str(v)) for v in values)}) AS array<string>)"

        params = params or {}
        named_scores = ", ".join(
            f"{literal(name)}, double({quote(name)})" for name in metrics
        )
        records = scores.selectExpr(
            "bigint(num) AS num",
            "mdl",
            "int(fold) AS fold",
            f"bigint({'run' if 'run' in scores.columns else 'num'}) AS run",
            "bigint(scored) AS scored",
            f"map({named_scores}) AS scores",
            f"{string_array_sql(model_columns)} AS model_columns",
            f"{string_array_sql(exclude_columns)} AS exclude_columns",
            f"{string_array_sql(cat_columns)} AS cat_columns",
            f"map_from_arrays({string_array_sql(params)}, {string_array_sql(params.values())}) AS params",
        )
        return self.table.append(records, batch)
