"""Exact distinct counts in a streaming aggregation."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming `dropDuplicates` does no partial aggregation before its shuffle, so it would send
    every duplicate of a hot key to one task.
    """

    # A nested function is serialized with the job, so executors do not need this package.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def with_first_occurrences(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Union `df` with the first occurrence of each row of `ids_df` that contains no nulls.

    `ids_df` contains the group keys and one id column, so counting that column per group gives
    the distinct count. State is stored per key and id and distributed across all partitions,
    whereas a set per group would grow without bound in a single partition.
    """
    distinct_ids_df = _deduplicate_within_batches(ids_df.dropna()).dropDuplicates()
    return df.unionByName(distinct_ids_df, allowMissingColumns=True)
