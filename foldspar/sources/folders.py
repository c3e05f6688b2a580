"""Datasets with a `split/class/file` layout, where the class folder name is the label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldspar.sources.files import HadoopPath


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list each file's `path` relative to `root`, without opening any files.

    As in every Spark file source, empty files and names that start with `_` or `.` are skipped.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    prefix = HadoopPath(spark, root).qualified() + "/"
    return files.selectExpr(f"substring(path, {len(prefix) + 1}) AS path")


def labelled_files(listing: DataFrame) -> DataFrame:
    """Parse three-segment paths into `split`, `class_name` and `file_name`; drop other rows."""
    return listing.filter(listing["path"].rlike(r"\A[^/]+/[^/]+/[^/]+\z")).selectExpr(
        "*",
        "split_part(path, '/', 1) AS split",
        "split_part(path, '/', 2) AS class_name",
        "split_part(path, '/', 3) AS file_name",
    )
