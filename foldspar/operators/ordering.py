"""Row numbers and running totals over a whole table, or over groups too large for one task.

A plain window sends each group to a single task. These operators range-partition the rows,
number each partition independently, and combine only the per-partition totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldspar import DEFAULT_SEED
from foldspar.functions.names import literal
from foldspar.operators.joins import lookup
from foldspar.runtime import checkpoint, measured_if_large

# Number of low bits `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def random_order(key: str, seed: int = DEFAULT_SEED) -> list[Column]:
    """Return a pseudorandom sort order that depends only on key and seed, not on file layout."""
    return [F.xxhash64(F.lit(seed).cast("bigint"), key), F.col(key)]


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> tuple[DataFrame, int]:
    """Add a zero-based row number and also return the row count. `order_by` should have no ties."""
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id_sql = f"int(shiftright({output_col}, {_ROW_BITS}))"
    row_counts = dict(sorted_df.groupBy(F.expr(partition_id_sql)).count().collect())
    offsets = [
        0,
        *accumulate(
            row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)
        ),
    ]
    offset_sql = (
        f"from_json({literal(str(offsets))}, 'array<bigint>')[{partition_id_sql}]"
    )
    return (
        sorted_df.withColumn(
            output_col, F.expr(f"{offset_sql} + {output_col} % {1 << _ROW_BITS}")
        ),
        offsets[-1],
    )


def with_group_position(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a zero-based `position` within each group, and `group_size`. Null keys form a group."""
    numbered_df, _ = with_position(df, [*by, *order_by])
    group_stats_df = numbered_df.groupBy(*by).agg(
        F.min("position").alias("_first"), F.count("*").alias("group_size")
    )
    joined_df = lookup(
        numbered_df, measured_if_large(group_stats_df), by, match_nulls=True
    )
    return joined_df.withColumn("position", F.expr("position - _first")).drop("_first")


def cumulative_counts(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Compute cumulative counts, returning one row per group and distinct non-null value.

    `ties` counts the rows with the value, `below` those with a smaller value and `total` all
    non-null rows in the group; `distinct_total` counts the group's distinct values. Equal values
    are aggregated before sorting, so duplicates add no sort cost.
    """
    counts_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("ties"))
    )
    # Range boundaries are sampled, so checkpoint to give both uses below the same partitions.
    partitioned_df = checkpoint(
        counts_df.repartitionByRange(*by, value_col).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*by)
    offsets_df = (
        partitioned_df.groupBy(*by, "_slice")
        .agg(F.sum("ties").alias("_rows"), F.count("*").alias("_values"))
        .select(
            *by,
            "_slice",
            (
                F.sum("_rows").over(group_window.orderBy("_slice")) - F.col("_rows")
            ).alias("_start"),
            F.sum("_rows").over(group_window).alias("total"),
            F.sum("_values").over(group_window).alias("distinct_total"),
        )
    )
    joined_df = lookup(
        partitioned_df, measured_if_large(offsets_df), [*by, "_slice"], match_nulls=True
    )
    partition_window = Window.partitionBy(*by, "_slice").orderBy(value_col)
    running_count = F.sum("ties").over(
        partition_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    count_below = (running_count + F.expr("_start - ties")).alias("below")
    return joined_df.select(
        *by, value_col, "ties", count_below, "total", "distinct_total"
    )


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first `n` rows by `order_by` with a one-based `place`, avoiding a full sort."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
