"""Impute missing values from group means, falling back to progressively coarser groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldspar.functions.names import quote
from foldspar.operators.joins import lookup


class GroupFill(NamedTuple):
    """An imputation rule that fills nulls in `column` with the SQL expression `estimate`.

    `means` maps aliases that `estimate` can reference to SQL expressions averaged per group.
    """

    column: str
    means: Mapping[str, str]
    estimate: str


def mean_fill(column: str) -> GroupFill:
    """Build a rule that imputes `column` with its group mean."""
    mean_col = f"_mean_{column}"
    return GroupFill(column, {mean_col: quote(column)}, quote(mean_col))


def mean_or_ratio_fill(column: str, base_col: str) -> GroupFill:
    """Build a rule that imputes `column` with the larger of its group mean and a ratio estimate.

    The ratio estimate is `base_col` times the group mean of `column / base_col`.
    """
    mean_col = f"_mean_{column}"
    ratio_col = f"_ratio_{column}"
    means = {
        mean_col: quote(column),
        ratio_col: f"try_divide({quote(column)}, {quote(base_col)})",
    }
    return GroupFill(
        column,
        means,
        f"greatest({quote(mean_col)}, {quote(ratio_col)} * {quote(base_col)})",
    )


def _keys_not_null_sql(keys: Sequence[str]) -> str:
    return " AND ".join(f"{quote(key)} IS NOT NULL" for key in keys)


def _over_clause(keys: Sequence[str]) -> str:
    return f"OVER (PARTITION BY {', '.join(map(quote, keys))})"


def group_means(
    df: DataFrame,
    levels: Sequence[Sequence[str]],
    means: Mapping[str, str],
    wanted: str = "true",
) -> DataFrame:
    """Return the first non-null means across `levels` for each combination of their keys.

    A level is skipped when any of its keys is null. Rows are pre-aggregated to sums and counts,
    so the windows process one row per key combination regardless of skew. All rows contribute to
    the means, but only combinations with a row matching the SQL predicate `wanted` are returned.
    """
    keys = list(dict.fromkeys(key for level in levels for key in level))
    totals_df = df.groupBy(*keys).agg(
        *[
            F.expr(f"{function}(double({sql})) AS _{function}{index}")
            for index, sql in enumerate(means.values())
            for function in ("sum", "count")
        ],
        F.expr(f"bool_or({wanted}) AS _wanted"),
    )

    def build_mean_sql(index: int, level: Sequence[str]) -> str:
        total, count = (
            f"sum(_{function}{index}) {_over_clause(level)}"
            for function in ("sum", "count")
        )
        return f"if({_keys_not_null_sql(level)}, try_divide({total}, {count}), NULL)"

    if common_keys := [key for key in keys if all(key in level for level in levels)]:
        # Repartition by the keys common to all levels so that every window reuses one shuffle.
        totals_df = totals_df.dropna(subset=common_keys).repartition(*common_keys)
        is_needed = F.expr(
            f"max(_wanted) OVER (PARTITION BY {', '.join(map(quote, common_keys))})"
        )
        totals_df = totals_df.withColumn("_needed", is_needed).filter("_needed")
    means_df = totals_df.selectExpr(
        *map(quote, keys),
        "_wanted",
        *[
            f"coalesce({', '.join(build_mean_sql(index, level) for level in levels)}) AS {quote(name)}"
            for index, name in enumerate(means)
        ],
    )
    return means_df.filter("_wanted").drop("_wanted")


def _with_group_means(
    df: DataFrame, levels: Sequence[Sequence[str]], means: Mapping[str, str]
) -> DataFrame:
    """Add a column for each group mean, using the first level where it is non-null."""
    result_df = df.withColumns({name: F.lit(None).cast("double") for name in means})
    # Process the coarsest level first to reuse the sort order from an upstream join.
    for level in reversed(levels):
        level_means = {
            name: F.expr(f"avg(double({sql})) {_over_clause(level)}")
            for name, sql in means.items()
        }
        keys_not_null = F.expr(_keys_not_null_sql(level))
        result_df = result_df.withColumns(
            {
                n: F.coalesce(F.when(keys_not_null, level_means[n]), quote(n))
                for n in means
            }
        )
    return result_df


def impute_from_groups(
    df: DataFrame,
    levels: Sequence[Sequence[str]],
    fills: Sequence[GroupFill],
    in_place: bool = False,
) -> DataFrame:
    """Impute nulls from group means of the original values. Nulls with no estimate remain null.

    Only rows with missing values are joined to the means; all other rows avoid the shuffle.
    `df` is scanned three times, so persist it first if it is expensive to compute.

    If `df` is already partitioned by the keys common to all levels, set `in_place` to use window
    functions instead. This scans `df` once but processes each group in a single task, so there
    must be no hot keys.
    """
    means = {name: sql for fill in fills for name, sql in fill.means.items()}
    fill_exprs = {
        f.column: F.expr(f"coalesce({quote(f.column)}, {f.estimate})") for f in fills
    }
    if in_place:
        return _with_group_means(df, levels, means).withColumns(fill_exprs).drop(*means)
    has_nulls = " OR ".join(f"{quote(fill.column)} IS NULL" for fill in fills)
    means_df = group_means(df, levels, means, wanted=has_nulls)
    join_keys = [column for column in means_df.columns if column not in means]
    imputed_df = lookup(
        df.filter(has_nulls), means_df, join_keys, match_nulls=True
    ).withColumns(fill_exprs)
    return df.filter(f"NOT ({has_nulls})").unionByName(imputed_df.drop(*means))
