"""Mergeable partial aggregates: shard counts, distinct-count sketches and running statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldspar.functions.names import literal, quote


def merge_counts(
    df: DataFrame, keys: Sequence[str], count: str, members_col: str
) -> DataFrame:
    """Sum `count` per key and count the distinct IDs in the `members_col` arrays as `member_count`.

    IDs are deduplicated by shuffling on key and ID, so no task has to hold a key's full ID set.
    """
    exploded_df = df.select(
        *keys, count, F.posexplode_outer(members_col).alias("_at", "_member")
    )
    partial_count = F.expr(f"sum(if(_at > 0, 0, {quote(count)})) AS _count")
    return (
        exploded_df.groupBy(*keys, "_member")
        .agg(partial_count)
        .groupBy(*keys)
        .agg(
            F.expr(f"coalesce(sum(_count), 0) AS {quote(count)}"),
            F.expr("count(_member) AS member_count"),
        )
    )


def group_shares(
    df: DataFrame,
    key: str,
    group_col: str,
    codes: Sequence[int | str],
    count: str,
    members_col: str,
    prefix: str,
) -> DataFrame:
    """Pivot counts and distinct member counts by group code for each non-null key.

    Each code yields `{prefix}_{code}_count` and `{prefix}_user_{code}_count`, their shares
    `{prefix}_prs_{code}` and `{prefix}_user_prs_{code}` (0 if the total is 0), and the mean of
    both shares, `{prefix}_avg_prs_{code}`. Keys with no group in `codes` get zeros.
    """
    in_codes = F.col(group_col).isin(list(codes))
    valid_df = df.dropna(subset=[key]).withColumn(
        members_col, F.when(in_codes, F.col(members_col))
    )
    measures = {prefix: quote(count), f"{prefix}_user": "member_count"}

    def count_sql(name: str, code: int | str) -> str:
        return quote(f"{name}_{code}_count")

    def share_sql(name: str, code: int | str) -> str:
        total_sql = " + ".join(count_sql(name, group_code) for group_code in codes)
        return f"coalesce(try_divide({count_sql(name, code)}, {total_sql}), 0D)"

    count_exprs = [
        F.expr(
            f"sum(if({quote(group_col)} = {literal(code)}, {measure}, 0)) AS {count_sql(name, code)}"
        )
        for name, measure in measures.items()
        for code in codes
    ]
    share_exprs = [
        f"{share_sql(n, c)} AS {quote(f'{n}_prs_{c}')}" for n in measures for c in codes
    ]
    mean_exprs = [
        f"({' + '.join(share_sql(n, c) for n in measures)}) / 2 AS {quote(f'{prefix}_avg_prs_{c}')}"
        for c in codes
    ]
    merged_df = merge_counts(valid_df, [key, group_col], count, members_col)
    return (
        merged_df.groupBy(key)
        .agg(*count_exprs)
        .selectExpr("*", *share_exprs, *mean_exprs)
    )


class MergeableSummary(Protocol):
    """Interface for per-key partial aggregates that can be merged."""

    keys: list[str]

    def of(self, df: DataFrame) -> DataFrame: ...

    def combine(self, summaries: DataFrame) -> DataFrame: ...


class DistinctSketches:
    """Per-key total count and HyperLogLog sketch of the IDs in an array column.

    A sketch takes at most 2 ** `precision` bytes; at 14, estimates are typically within 1%.
    """

    def __init__(
        self, keys: Sequence[str], count: str, members_col: str, precision: int = 14
    ):
        self.keys = list(keys)
        self.count = count
        self.members = members_col
        self.precision = precision

    def of(self, df: DataFrame) -> DataFrame:
        """Aggregate raw rows into per-key summaries, ignoring rows with a null key."""
        exploded_df = df.dropna(subset=self.keys).select(
            *self.keys,
            self.count,
            F.posexplode_outer(self.members).alias("_at", "_member"),
        )
        return exploded_df.groupBy(*self.keys).agg(
            F.expr(f"coalesce(sum(if(_at > 0, 0, {quote(self.count)})), 0)").alias(
                self.count
            ),
            F.hll_sketch_agg("_member", self.precision).alias("sketch"),
        )

    def combine(self, summaries: DataFrame) -> DataFrame:
        """Merge partial summaries into one row per key."""
        return summaries.groupBy(*self.keys).agg(
            F.sum(self.count).alias(self.count),
            F.hll_union_agg("sketch").alias("sketch"),
        )

    def finish(self, summaries: DataFrame, output_col: str) -> DataFrame:
        """Replace the sketch with its estimated distinct count in `output_col`."""
        return summaries.withColumn(output_col, F.hll_sketch_estimate("sketch")).drop(
            "sketch"
        )


class RunningStats:
    """Mergeable per-key counts and the min, max and mean of each measure.

    `counts` maps output names to the column whose non-null values they count, or to "*". The
    `summaries` column tracks how many partial results from `of` have been merged into a row.
    """

    def __init__(
        self, keys: Sequence[str], counts: Mapping[str, str], measures: Sequence[str]
    ):
        self.keys = list(keys)
        self.counts = dict(counts)
        self.measures = list(measures)
        self._parts = [(name, "count", column) for name, column in counts.items()] + [
            (f"{measure}_{agg_name}", agg_name, measure)
            for measure in measures
            for agg_name in ("min", "max", "sum", "count")
        ]

    def of(self, df: DataFrame) -> DataFrame:
        """Aggregate raw rows into per-key summaries, ignoring rows with a null key."""
        aggs = [
            getattr(F, agg_name)(column).alias(name)
            for name, agg_name, column in self._parts
        ]
        valid_df = df.dropna(subset=self.keys)
        return valid_df.groupBy(*self.keys).agg(*aggs, F.expr("1L AS summaries"))

    def combine(self, summaries: DataFrame) -> DataFrame:
        """Merge partial summaries into one row per key."""
        merge_funcs = {"min": F.min, "max": F.max, "sum": F.sum, "count": F.sum}
        aggs = [
            merge_funcs[agg_name](name).alias(name) for name, agg_name, _ in self._parts
        ]
        return summaries.groupBy(*self.keys).agg(
            *aggs, F.expr("sum(summaries) AS summaries")
        )

    def finish(self, summaries: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Return the counts and `{measure}_min`, `_max` and `_mean` (0 if all values are null)."""
        stat_exprs = [
            f"coalesce({sql}, 0D) AS {quote(f'{m}_{name}')}"
            for m in self.measures
            for name, sql in {
                "min": quote(f"{m}_min"),
                "max": quote(f"{m}_max"),
                "mean": f"try_divide({quote(f'{m}_sum')}, {quote(f'{m}_count')})",
            }.items()
        ]
        leading_cols = map(quote, [*self.keys, *self.counts])
        return summaries.selectExpr(*leading_cols, *stat_exprs, *map(quote, carry))
