"""Session setup and helpers for safely materializing, sizing and collecting DataFrames."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldspar.functions.names import quote
from foldspar.sources.files import ManagedFolders

T = TypeVar("T")
R = TypeVar("R")

# Maximum metadata rows (categories, runs, per-column statistics) to collect to the driver.
METADATA_ROW_LIMIT = 100_000

# Input sizes above which a scan may be, or is certain to be, split into multiple tasks.
_MAYBE_SPLIT_BYTES = 16 << 20
_SURELY_SPLIT_BYTES = 256 << 20

# A broadcast lookup table may be up to _BROADCAST_FACTOR times the broadcast threshold,
# provided the fact table is at least _FACTS_FACTOR times its size.
_BROADCAST_FACTOR, _FACTS_FACTOR = 8, 8
_MAX_BROADCAST_BYTES = 512 << 20
# Per-row and per-field overhead of a broadcast hash table, excluding variable-length data.
_HASHED_ROW_BYTES, _HASHED_FIELD_BYTES = 64, 10

# Spark local property holding the folder of the innermost `temporary_scratch` block.
_SCRATCH_SCOPE_KEY = "foldspar.scratch.scope"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_session(
    app_name: str = "foldspar",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


@contextmanager
def settings(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Override the session configuration for the duration of a `with` block."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not configured and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="foldspar-"))
    return (configured or context.getCheckpointDir()).rstrip("/")


def scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{shared_dir(spark)}/foldspar/scratch/{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created inside the `with` block when it exits.

    Results that depend on those tables must be written or collected inside the block. The scope
    covers only the calling thread and threads it starts through `map_concurrently`.
    """
    context = spark.sparkContext
    managed_folders = ManagedFolders(spark)
    outer_scope = context.getLocalProperty(_SCRATCH_SCOPE_KEY)
    context.setLocalProperty(
        _SCRATCH_SCOPE_KEY, managed_folders.reserve(scratch_path(spark))
    )
    try:
        yield
    finally:
        context.setLocalProperty(_SCRATCH_SCOPE_KEY, outer_scope)
        managed_folders.release()


def scratch_table_path(spark: SparkSession) -> str:
    """Return a unique path, scoped to the enclosing `temporary_scratch` block if there is one."""
    scope = spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE_KEY)
    return f"{scope}/{uuid.uuid4().hex}" if scope else scratch_path(spark)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df` in bytes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def split_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes per partition when reading a splittable file."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `df` is known to be within `spark.sql.autoBroadcastJoinThreshold`."""
    return estimated_bytes(df) <= _broadcast_threshold(df.sparkSession)


def should_broadcast(table: DataFrame, facts: DataFrame) -> bool:
    """Return whether broadcasting `table` is cheaper than shuffling `facts`.

    `table` may moderately exceed the broadcast threshold, but must be much smaller than `facts`
    on disk. Since files are compressed, its in-memory size is also checked and must leave most
    of the heap free.
    """
    spark = table.sparkSession
    size = estimated_bytes(table)
    max_size = min(
        _BROADCAST_FACTOR * _broadcast_threshold(spark),
        estimated_bytes(facts) / _FACTS_FACTOR,
    )
    if size > max_size or any("<" in dtype for _, dtype in table.dtypes):
        return False
    varlen_cols = [
        quote(name) for name, dtype in table.dtypes if dtype in ("string", "binary")
    ]
    overhead = _HASHED_ROW_BYTES + _HASHED_FIELD_BYTES * len(table.columns)
    row_size_sql = " + ".join(
        [
            f"{overhead}L",
            *(f"coalesce(octet_length({name}), 0)" for name in varlen_cols),
        ]
    )
    memory_bytes = table.selectExpr(f"sum({row_size_sql})").first()[0] or 0
    return memory_bytes <= min(_heap_bytes(spark) // 8, _MAX_BROADCAST_BYTES)


def _heap_bytes(spark: SparkSession) -> int:
    """Return the smaller of the driver and executor heap sizes; a broadcast must fit in both."""
    driver_heap = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return (
        driver_heap
        if is_local(spark)
        else min(driver_heap, spark._jsc.sc().executorMemory() << 20)
    )


def has_small_inputs(df: DataFrame) -> bool:
    """Return whether total input size is within the broadcast threshold, making skew negligible."""
    inputs = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(inputs.apply(index).stats().sizeInBytes()) for index in range(inputs.size())
    ]
    return sum(sizes) <= _broadcast_threshold(df.sparkSession)


def measured(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `df` as a scratch table so that join planning uses its actual size.

    An aggregate inherits its input's size estimate. Without accurate statistics, Spark would
    shuffle an entire fact table to join it with only a few rows.
    """
    path = path or scratch_table_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def measured_if_large(df: DataFrame) -> DataFrame:
    """Materialize `df` with `measured` unless its size estimate already allows a broadcast."""
    return df if fits_broadcast(df) else measured(df)


def spread(scan: DataFrame, task_bytes: int = 256 << 10) -> DataFrame:
    """Repartition a small input across cores before expensive processing.

    A small file often has a single row group, so only one task reads it. Targets at least
    `task_bytes` per partition. Inputs with enough parallelism are returned unchanged.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    size = estimated_bytes(scan)
    if not 2 * task_bytes <= size <= _SURELY_SPLIT_BYTES:
        return scan
    if size > _MAYBE_SPLIT_BYTES:
        nonempty_partitions = scan.selectExpr("spark_partition_id()").distinct().count()
        if 2 * nonempty_partitions > cores:
            return scan
    return scan.repartition(min(cores, size // task_bytes))


def collect_bounded(
    df: DataFrame, description: str, limit: int = METADATA_ROW_LIMIT
) -> list[Row]:
    """Collect all rows to the driver, raising ValueError if there are more than `limit`."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit} {description}.")
    return rows


def small_table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a DataFrame from local rows, such as settings or scores, without a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def map_concurrently(
    spark: SparkSession, function: Callable[[T], R], items: Iterable[T], limit: int = 10
) -> list[R]:
    """Apply `function` to every item, submitting Spark jobs from up to `limit` threads.

    Threads inherit the caller's job group and scheduler pool, so cancellation still works.
    """
    items = list(items)
    if len(items) < 2:
        return [function(item) for item in items]
    pool = ThreadPoolExecutor(limit)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(function), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
