"""Helpers for running Arrow functions in Spark tasks and materialising intermediate tables."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldspar.llm.arrays import iter_chunk_slices, get_byte_buffers
from foldspar.llm.expressions import passthrough_columns
from foldspar.runtime import measured, scratch_path, settings
from foldspar.sources.files import HadoopPath

Batches = Iterator[pa.RecordBatch]

_SUM_CHUNK_SIZE = 1 << 13


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` to `path` or a scratch table, clean up its shuffle files, and read it back.

    This truncates lineage, survives executor loss and provides size statistics for join planning.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with settings(df.sparkSession, cleanup_conf):
        return measured(df, path)


@cache
def _distribute_package(spark: SparkSession) -> None:
    """Make this package importable on executors where it is not installed."""
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    zip_path = HadoopPath(spark, f"{scratch_path(spark)}.zip")
    zip_path.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.qualified())


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields lists of columns (Arrow, NumPy or plain lists)."""
    _distribute_package(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield from pa.table(list(columns), schema=arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def iter_text_slices(
    batches: Batches, slice_bytes: int
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield (rows, texts) with about `slice_bytes` bytes of `text`; nulls in texts become empty."""
    for batch in batches:
        texts = (
            batch["text"].fill_null("") if batch["text"].null_count else batch["text"]
        )
        for row_slice in iter_chunk_slices(get_byte_buffers(texts)[1], slice_bytes):
            yield batch[row_slice], texts[row_slice]


def annotate(
    docs: DataFrame,
    annotator: Callable[[pa.Array], Sequence],
    ddl: str,
    keep_columns: Sequence[str] = ("doc_id",),
    slice_bytes: int = 1 << 20,
) -> DataFrame:
    """Return `keep_columns` followed by the `ddl` columns that `annotator` computes per text slice.

    The annotator receives null texts as empty strings and malformed UTF-8 as replacement characters.
    """
    added_schema = StructType.fromDDL(ddl)
    passthrough_schema = docs.select(
        *passthrough_columns(keep_columns, added_schema.names)
    ).schema
    input_df = docs.select(
        *passthrough_columns(passthrough_schema.names, ["text"]),
        F.make_valid_utf8("text").alias("text"),
    )

    def annotate_partition(batches: Batches) -> Iterator[list]:
        for batch, texts in iter_text_slices(batches, slice_bytes):
            yield [
                *(batch[name] for name in passthrough_schema.names),
                *annotator(texts),
            ]

    return map_batches(
        input_df,
        annotate_partition,
        StructType(passthrough_schema.fields + added_schema.fields),
    )


def sum_vectors(
    df: DataFrame, func: Callable[[Batches], Iterable[np.ndarray]], size: int
) -> np.ndarray:
    """Sum the vectors of length `size` that `func` yields across all partitions.

    Each task computes a partial sum, and the partial sums are shuffled and merged by chunk, so the
    driver collects only one vector regardless of the number of tasks.
    """

    def compute_partial_sums(batches: Batches) -> Iterator[list]:
        total = sum(func(batches), np.zeros(size))
        for start in range(0, size, _SUM_CHUNK_SIZE):
            if (chunk := total[start : start + _SUM_CHUNK_SIZE]).any():
                yield [[start], [chunk.tobytes()]]

    def merge_partial_sums(batches: Batches) -> Iterator[list]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, chunk in zip(batch["start"].to_pylist(), batch["chunk"]):
                totals[start] = totals.get(start, 0) + np.frombuffer(chunk.as_py())
        yield [list(totals), [chunk.tobytes() for chunk in totals.values()]]

    ddl = "start bigint, chunk binary"
    chunks_df = map_batches(
        map_batches(df, compute_partial_sums, ddl).repartition("start"),
        merge_partial_sums,
        ddl,
    )
    result = np.zeros(size)
    for start, chunk in chunks_df.collect():
        result[start : start + _SUM_CHUNK_SIZE] = np.frombuffer(chunk)
    return result
