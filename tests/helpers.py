"""Test helpers for comparing Spark results with DuckDB and inspecting query plans."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from foldspar.runtime import settings
from foldspar.sources.tables import SCHEMAS


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run `sql` in DuckDB against the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def read_frame(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir, f"{name}.parquet"))


def frame_to_rows(pdf: pd.DataFrame) -> list[tuple]:
    """Convert a pandas DataFrame to row tuples, replacing missing values with None."""
    return list(
        pdf.astype(object).where(pdf.notna(), None).itertuples(index=False, name=None)
    )


def _sort_key(value):
    if value is None:
        return (0, 0)
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    return (1, float(f"{value:.6g}") if isinstance(value, float) else value)


def _values_match(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point error."""
    actual = actual.collect() if isinstance(actual, DataFrame) else list(actual)
    expected = expected.collect() if isinstance(expected, DataFrame) else list(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_indices = {
        i for row in actual for i, value in enumerate(row) if isinstance(value, float)
    }

    def row_sort_key(row):
        return [
            _sort_key(row[i])
            for i in sorted(range(len(row)), key=float_indices.__contains__)
        ]

    pairs = zip(sorted(actual, key=row_sort_key), sorted(expected, key=row_sort_key))
    for actual_row, expected_row in pairs:
        differences = [
            pair
            for pair in enumerate(zip(actual_row, expected_row))
            if not _values_match(*pair[1])
        ]
        assert (
            len(actual_row) == len(expected_row) and not differences
        ), f"{differences[:5]} in {actual_row[:4]}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert sorted(df.columns) == sorted(columns)
    assert_same_rows(df.select(*columns), rows)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def force_shuffle_plans(spark: SparkSession):
    """Disable automatic broadcast joins and partition coalescing to simulate large-table plans."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return settings(spark, conf)
