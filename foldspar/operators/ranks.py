"""Percentile ranks for comparing model scores on different scales."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldspar.functions.names import double_array_sql, quote
from foldspar.operators.joins import lookup
from foldspar.operators.ordering import cumulative_counts


def with_ranks(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Add one-based ascending ranks of `value_col` within each group. Nulls get null ranks.

    `average_rank` is the mean position of tied rows. `pct_rank` divides it by the group's
    non-null count, and `distinct_rank` by its distinct count.
    """
    join_keys = [*by, value_col]
    rank_sql = "(below + (ties + 1) / 2)"
    ranks_df = cumulative_counts(df, by, value_col).selectExpr(
        *map(quote, join_keys),
        f"{rank_sql} AS average_rank",
        f"{rank_sql} / total AS pct_rank",
        f"{rank_sql} / distinct_total AS distinct_rank",
    )
    return lookup(df, ranks_df, join_keys, match_nulls=True)


def average_ranks(
    df: DataFrame,
    keys: Sequence[str],
    member_col: str,
    partition_by: Sequence[str],
    columns: Mapping[str, str],
) -> DataFrame:
    """Average each key's percentile ranks per ensemble member, then across members.

    `columns` maps output names to score columns, each ranked within the `partition_by` groups.
    """
    id_cols = list(dict.fromkeys([*keys, member_col, *partition_by]))
    scores_df = df.selectExpr(
        *map(quote, id_cols),
        f"posexplode({double_array_sql(columns.values())}) AS (_column, _score)",
    ).filter("_score IS NOT NULL")
    ranked_df = with_ranks(scores_df, [*partition_by, "_column"], "_score")
    per_member_df = ranked_df.groupBy(*keys, member_col).agg(
        *[
            F.expr(f"avg(pct_rank) FILTER (WHERE _column = {index}) AS {quote(name)}")
            for index, name in enumerate(columns)
        ]
    )
    return per_member_df.groupBy(*keys).agg(
        *[F.avg(quote(name)).alias(name) for name in columns]
    )
