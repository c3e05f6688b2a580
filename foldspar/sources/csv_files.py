"""Read and write typed CSV data, preserving whitespace, quotes and newlines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from foldspar.functions.names import quote
from foldspar.runtime import estimated_bytes, split_bytes
from foldspar.sources.files import HadoopPath

# RFC 4180: embedded quotes are doubled, and leading and trailing spaces are part of the value.
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as a new folder of CSV files with headers; null becomes an empty field."""
    df.write.options(**DIALECT).csv(path)


def _parse_field_sql(field: StructField) -> str:
    name = quote(field.name)
    expr = f"nullif({name}, '')"
    if isinstance(field.dataType, NumericType):
        expr = f"if(trim({name}) IN ('', 'NaN', 'nan', 'NAN'), NULL, {name})"
    if isinstance(field.dataType, IntegralType):
        # Tools without nullable integers write 2015 as 2.015e3 or 2015.0 when a column has nulls.
        integer_expr = (
            f"if(double({expr}) % 1 = 0, bigint(double({expr})), bigint({expr}))"
        )
        expr = f"if(contains({name}, '.'), {integer_expr}, bigint({expr}))"
    return f"CAST({expr} AS {field.dataType.simpleString()}) AS {name}"


def needs_multiline(spark: SparkSession, paths: Sequence[str]) -> bool:
    """Return whether to read the CSV input in `multiLine` mode, which disables file splitting.

    Only quoted line breaks require it; they are detected as lines with an odd number of quotes.
    Input that fits in a single partition skips the check and always uses `multiLine`.
    """
    lines = spark.read.text(list(paths), recursiveFileLookup=True)
    if estimated_bytes(lines) <= split_bytes(spark):
        return True
    return not lines.filter("""regexp_count(value, '"') % 2 = 1""").isEmpty()


def read_csv(
    spark: SparkSession, path: str, ddl: str, multi_line: bool | None = None
) -> DataFrame:
    """Read the columns declared in `ddl`, matched by name, from a CSV file or folder.

    Empty fields and NaN become null. Under Spark's default ANSI mode, any other non-numeric value
    in a numeric column fails the read. Large files are split across tasks unless they contain
    quoted line breaks; set `multi_line` explicitly to skip the scan that detects them.
    """
    if not HadoopPath(spark, path).exists():
        raise FileNotFoundError(f"CSV input is missing: {path}")
    multi_line = needs_multiline(spark, [path]) if multi_line is None else multi_line
    options = {**DIALECT, "multiLine": multi_line, "enforceSchema": False}
    schema = StructType.fromDDL(ddl)
    header = spark.read.options(**options).csv(path).columns
    missing = [name for name in schema.names if name not in header]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}.")
    string_schema = StructType([StructField(name, StringType()) for name in header])
    raw_df = spark.read.options(**options).schema(string_schema).csv(path)
    return raw_df.selectExpr(*map(_parse_field_sql, schema))
