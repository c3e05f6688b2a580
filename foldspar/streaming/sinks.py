"""Streaming table sinks with exactly-once semantics across restarts.

By default, a query processes all available files and stops, which suits scheduled jobs. Setting
`every` to a trigger interval, such as "1 minute", keeps it polling until stopped. With `expire`,
such a query also deletes the keyed table versions it wrote once they have long been superseded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from foldspar.operators.partials import MergeableSummary
from foldspar.runtime import is_local, settings, small_table
from foldspar.sources.store import KeyedTable

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _state_store_conf(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings, which are fixed when a query first starts.

    State grows with the data, so clusters default to RocksDB if no provider is configured. In
    local mode, state partitions are capped at the core count, as more only add files per batch.
    """
    if is_local(spark):
        num_partitions = min(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
            spark.sparkContext.defaultParallelism,
        )
        return {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)}
    return {} if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) else ROCKSDB_STATE_CONF


def _run_query(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None
) -> None:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with settings(spark, _state_store_conf(spark)):
        query = (
            writer.option("checkpointLocation", f"{folder}/progress")
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_to_table(
    stream: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Append the stream's rows to the Parquet table `{folder}/table`, and return that table."""
    writer = stream.writeStream.format("parquet").option("path", f"{folder}/table")
    _run_query(stream.sparkSession, writer, folder, every)
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{folder}/table")


def upsert_into_table(
    stream: DataFrame,
    keys: Sequence[str],
    folder: str,
    every: str | None = None,
    expire: bool = False,
) -> DataFrame:
    """Upsert updated aggregates into the keyed table `{folder}/table`, and return that table."""
    table = KeyedTable(stream.sparkSession, f"{folder}/table", keys, expire=expire)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, str(batch_id)):
            # A replayed batch is already written, but must be evaluated to commit its state.
            batch_df.write.format("noop").mode("append").save()

    _run_query(
        table.spark,
        stream.writeStream.outputMode("update").foreachBatch(upsert_batch),
        folder,
        every,
    )
    return _read_or_empty(table, like=stream)


def merge_into_table(
    stream: DataFrame,
    summary: MergeableSummary,
    folder: str,
    every: str | None = None,
    expire: bool = False,
) -> DataFrame:
    """Merge each batch's `summary` into the keyed table `{folder}/table`, and return that table.

    The table is the only state, so other jobs can read the summaries and merge them further.
    """
    table = KeyedTable(
        stream.sparkSession, f"{folder}/table", summary.keys, expire=expire
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(summary.of(batch_df), summary.combine, str(batch_id))

    _run_query(table.spark, stream.writeStream.foreachBatch(merge_batch), folder, every)
    return _read_or_empty(table, like=summary.of(stream))


def _read_or_empty(table: KeyedTable, like: DataFrame) -> DataFrame:
    return (
        table.read()
        if table.exists()
        else small_table(table.spark, [], like.schema.toDDL())
    )
