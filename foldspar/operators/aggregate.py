"""Per-entity aggregations over a child table, used to build every feature table."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldspar.functions.names import (
    column_label,
    double_array_sql,
    literal,
    quote,
    require_unique,
)
from foldspar.operators.group_arrays import array_stats, supports_array_stats
from foldspar.operators.joins import attach_features, lookup
from foldspar.operators.quantiles import exact_quantiles
from foldspar.runtime import (
    METADATA_ROW_LIMIT,
    collect_bounded,
    measured,
    has_small_inputs,
    shuffle_partitions,
)

# Maximum number of rows per group that a task may hold in memory.
GROUP_ROW_LIMIT = 50_000
# Maximum number of values sorted and grouped per task, to avoid spilling to disk.
_TASK_CELLS = 4_000_000

# Aggregates of `{x}` with fixed-size partial state. `std` is the sample standard deviation.
# `skew` is the adjusted Fisher-Pearson coefficient: null for fewer than three values, and zero
# for constant values.
_MERGEABLE_AGGS = {
    "count": "count({x})",
    "sum": "coalesce(sum({x}), 0)",
    "min": "min({x})",
    "max": "max({x})",
    "mean": "avg({x})",
    "std": "stddev_samp({x})",
    "skew": """CASE WHEN count({x}) < 3 THEN NULL
        WHEN min({x}) = max({x}) OR stddev_samp({x}) < 1e-9 THEN 0D
        ELSE skewness({x}) * sqrt(count({x}) * (count({x}) - 1D)) / (count({x}) - 2) END""",
}

# Aggregates that hold a group's values in memory. `mode` breaks ties by the smallest value.
_IN_MEMORY_AGGS = {
    "sorted": "sort_array(collect_list({x}))",
    "nunique": "bigint(size(collect_set({x})))",
    "mode": "mode({x}, true)",
}

# Statistics computed from the sorted array `{x}`, and the intermediate columns they depend on.
# This is about twice as fast as updating the moments of many columns row by row.
_SORTED_STEPS = (
    "try_divide(aggregate({x}, 0D, (total, v) -> total + v), size({x})) AS {x}_mean",
    """sqrt(aggregate({x}, 0D, (total, v) -> total + (v - {x}_mean) * (v - {x}_mean))
        / if(size({x}) > 1, size({x}) - 1, NULL)) AS {x}_std""",
)
_MEDIAN_SQL = (
    "(double(get({x}, int((size({x}) - 1) / 2))) + get({x}, int(size({x}) / 2))) / 2"
)
_SORTED_ARRAY_AGGS = {
    "min": "get({x}, 0)",
    "max": "try_element_at({x}, -1)",
    "median": _MEDIAN_SQL,
    "approx_median": _MEDIAN_SQL,
    "std": "{x}_std",
    "skew": """CASE WHEN size({x}) < 3 THEN NULL
        WHEN get({x}, 0) = try_element_at({x}, -1) OR {x}_std < 1e-9 THEN 0D
        ELSE aggregate({x}, 0D, (total, v) -> total + (v - {x}_mean) * pow(v - {x}_mean, 2))
            / pow({x}_std, 3) * size({x}) / (size({x}) - 1) / (size({x}) - 2) END""",
}

# `approx_median` is exact for small groups. For large groups, the rank error is at most 0.1%.
_APPROX_AGGS = {"approx_median": "percentile_approx(double({x}), 0.5, 1000)"}

AGG_FUNCTIONS = (*_MERGEABLE_AGGS, "median", "nunique", "mode", *_APPROX_AGGS)


class Stat(NamedTuple):
    """An output column `name` that aggregates the SQL expression `value` with `function`.

    `function` is one of `AGG_FUNCTIONS`. If set, `default` replaces null results.
    """

    name: str
    function: str
    value: str
    default: float | None = None


def column_stats(
    columns: Sequence[str], functions: Sequence[str], name: str = "{column}_{function}"
) -> list[Stat]:
    """Build a `Stat` for each combination of column and function."""
    return [
        Stat(name.format(column=column, function=function), function, quote(column))
        for column in columns
        for function in functions
    ]


def pivot_stats(stats: Sequence[Stat], conditions: Mapping[str, str]) -> list[Stat]:
    """Build a conditional `{label}_{stat}` per labelled SQL condition and stat, defaulting to 0."""
    return [
        Stat(
            f"{label}_{stat.name}",
            stat.function,
            f"if({condition}, {stat.value}, NULL)",
            0,
        )
        for label, condition in conditions.items()
        for stat in stats
    ]


def category_conditions(
    column: str, categories: Sequence[str], reserved: Sequence[str] = ()
) -> dict[str, str]:
    """Build a labelled SQL condition per category for `pivot_stats`, avoiding `reserved` labels."""
    labels = [
        column_label(f"{value}." if value in reserved else value)
        for value in categories
    ]
    require_unique(labels)
    return dict(
        zip(labels, (f"{quote(column)} = {literal(value)}" for value in categories))
    )


def distinct_values(df: DataFrame, column: str, limit: int = 1_000) -> list:
    """Collect the sorted, distinct, non-null values of a pivot column."""
    distinct_df = df.select(column).dropna().distinct()
    return sorted(
        row[0] for row in collect_bounded(distinct_df, f"values of {column}", limit)
    )


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    stats: Sequence[Stat],
    group_row_limit: int = GROUP_ROW_LIMIT,
) -> DataFrame:
    """Compute one row of statistics per group, ignoring null values and null keys.

    Rows are shuffled once regardless of the number of statistics. Medians, modes and distinct
    counts hold a whole group in memory, so groups with more than `group_row_limit` rows are
    detected first and aggregated separately, with each group distributed across the cluster.
    """
    if unknown := {stat.function for stat in stats} - set(AGG_FUNCTIONS):
        raise ValueError(
            f"Unknown statistics {sorted(unknown)}; there are {AGG_FUNCTIONS}."
        )
    require_unique([*keys, *(stat.name for stat in stats)])
    aliases = {
        value: f"_v{i}" for i, value in enumerate(dict.fromkeys(s.value for s in stats))
    }
    columns = [
        *map(quote, keys),
        *[f"{value} AS {alias}" for value, alias in aliases.items()],
    ]
    source_df = df.dropna(subset=list(keys))
    rows = source_df.selectExpr(*columns)
    stats = [stat._replace(value=aliases[stat.value]) for stat in stats]
    # Defer the projection until after the shuffle if it is wider than the source, as with pivots.
    if len(columns) <= len(df.columns) or df.isStreaming or has_small_inputs(df):
        source_df, columns = rows, list(map(quote, rows.columns))

    def aggregate_small_groups(input_df: DataFrame) -> DataFrame:
        tasks = _task_count(rows)
        return _small_group_stats(
            _repartition_by_keys(input_df, keys, tasks).selectExpr(*columns),
            keys,
            stats,
            tasks,
        )

    if all(stat.function in _MERGEABLE_AGGS for stat in stats):
        result_df = _aggregate(rows, keys, stats)
    elif (large_keys_df := _find_large_groups(rows, keys, group_row_limit)) is None:
        result_df = aggregate_small_groups(source_df)
    else:
        flagged_df = lookup(
            source_df, large_keys_df.selectExpr("*", "true AS _large"), keys
        )
        large_stats_df = _large_group_stats(
            flagged_df.filter("_large").selectExpr(*columns), keys, stats, large_keys_df
        )
        result_df = aggregate_small_groups(
            flagged_df.filter("_large IS NULL")
        ).unionByName(large_stats_df)
    return result_df.selectExpr(*map(quote, keys), *map(_with_default, stats))


def _with_default(stat: Stat) -> str:
    name = quote(stat.name)
    return (
        name
        if stat.default is None
        else f"coalesce({name}, {literal(stat.default)}) AS {name}"
    )


def _aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    stats: Sequence[Stat],
    sql: Mapping[str, str] = _MERGEABLE_AGGS,
) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *[
            F.expr(f"{sql[s.function].format(x=s.value)} AS {quote(s.name)}")
            for s in stats
        ]
    )


def _find_large_groups(
    rows: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame | None:
    """Return the keys of groups with more than `limit` rows, or None if there are none."""
    large_keys_df = (
        rows.groupBy(*keys).agg(F.expr("count(*) AS _rows")).filter(f"_rows > {limit}")
    )
    large_keys_df = large_keys_df.drop("_rows")
    head = large_keys_df.limit(METADATA_ROW_LIMIT + 1).toArrow()
    if head.num_rows > METADATA_ROW_LIMIT:
        return measured(large_keys_df)
    return (
        rows.sparkSession.createDataFrame(head, large_keys_df.schema)
        if head.num_rows
        else None
    )


def _task_count(rows: DataFrame) -> int:
    """Return the number of tasks needed to aggregate `rows` in memory."""
    return (
        1
        if has_small_inputs(rows)
        else math.ceil(rows.count() * len(rows.columns) / _TASK_CELLS)
    )


def _repartition_by_keys(rows: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    # Shuffle raw rows to skip map-side aggregation. A small group rarely has two rows in the same
    # input split, and its partial aggregates would be several times larger than the rows.
    if tasks < 2:
        return rows.repartition(*keys)
    spark = rows.sparkSession
    default_partitions = min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return rows.repartition(max(tasks, default_partitions), *keys)


def _small_group_stats(
    partitioned_df: DataFrame, keys: Sequence[str], stats: Sequence[Stat], tasks: int
) -> DataFrame:
    """Compute statistics for groups that are each contained in a single partition.

    Python workers are used only when the input is large enough to justify their overhead.
    """
    native_stats_df = _collect_list_stats(partitioned_df, keys, stats)
    stat_specs = [(stat.function, stat.value) for stat in stats]
    if tasks > 1 and supports_array_stats(partitioned_df, keys, stat_specs):
        return array_stats(partitioned_df, keys, stat_specs, native_stats_df.schema)
    return native_stats_df


def _collect_list_stats(
    partitioned_df: DataFrame, keys: Sequence[str], stats: Sequence[Stat]
) -> DataFrame:
    sort_based_functions = _SORTED_ARRAY_AGGS.keys() - {"min", "max"}
    array_cols = {
        s.value: f"{s.value}_sorted"
        for s in stats
        if s.function in sort_based_functions
    }
    derived_stats = [
        stat
        for stat in stats
        if stat.value in array_cols and stat.function in _SORTED_ARRAY_AGGS
    ]
    direct_stats = [stat for stat in stats if stat not in derived_stats]
    direct_stats += [
        Stat(array_col, "sorted", value) for value, array_col in array_cols.items()
    ]
    agg_df = _aggregate(
        partitioned_df, keys, direct_stats, _MERGEABLE_AGGS | _IN_MEMORY_AGGS
    )
    for step in _SORTED_STEPS:
        agg_df = agg_df.selectExpr(
            "*", *[step.format(x=array_col) for array_col in array_cols.values()]
        )
    columns = {
        s.name: F.expr(_SORTED_ARRAY_AGGS[s.function].format(x=array_cols[s.value]))
        for s in derived_stats
    }
    return agg_df.withColumns(columns).selectExpr(
        *map(quote, [*keys, *(s.name for s in stats)])
    )


def _large_group_stats(
    rows: DataFrame,
    keys: Sequence[str],
    stats: Sequence[Stat],
    large_keys_df: DataFrame,
) -> DataFrame:
    single_pass_functions = ("count", "sum", "min", "max", "mean", "approx_median")
    if any(stat.function not in single_pass_functions for stat in stats):
        rows = measured(rows)
    aggregators = {
        single_pass_functions: partial(_aggregate, sql=_MERGEABLE_AGGS | _APPROX_AGGS),
        ("std", "skew"): _moment_stats,
        ("median",): _median_stats,
        ("nunique", "mode"): _frequency_stats,
    }
    stats_dfs = [
        aggregator(rows, keys, matching_stats)
        for functions, aggregator in aggregators.items()
        if (matching_stats := [stat for stat in stats if stat.function in functions])
    ]
    return attach_features(large_keys_df, stats_dfs, keys)


def _pivot_stats(
    long_df: DataFrame, keys: Sequence[str], stats: Sequence[Stat]
) -> DataFrame:
    """Pivot on `column_name` to one row per group. The input has one column per function."""
    pivot_aggs = [
        Stat(
            stat.name, "max", f"if(column_name = '{stat.value}', {stat.function}, NULL)"
        )
        for stat in stats
    ]
    return _aggregate(long_df, keys, pivot_aggs)


def _moment_stats(
    rows: DataFrame, keys: Sequence[str], stats: Sequence[Stat]
) -> DataFrame:
    """Compute `std` and `skew` in long format, since Spark skips codegen for wide aggregations."""
    value_cols = list(dict.fromkeys(stat.value for stat in stats))
    long_df = rows.selectExpr(
        *map(quote, keys), f"posexplode({double_array_sql(value_cols)}) AS (_at, _x)"
    )
    moments_df = _aggregate(
        long_df, [*keys, "_at"], column_stats(["_x"], ["std", "skew"], "{function}")
    )
    name_expr = F.expr(f"array({', '.join(map(literal, value_cols))})[_at]")
    return _pivot_stats(moments_df.withColumn("column_name", name_expr), keys, stats)


def _median_stats(
    rows: DataFrame, keys: Sequence[str], stats: Sequence[Stat]
) -> DataFrame:
    quantiles_df = exact_quantiles(rows, [stat.value for stat in stats], [0.5], keys)
    return _pivot_stats(
        quantiles_df.selectExpr("*", "quantiles[0] AS median"), keys, stats
    )


def _frequency_stats(
    rows: DataFrame, keys: Sequence[str], stats: Sequence[Stat]
) -> DataFrame:
    """Compute distinct counts and modes from per-group value counts."""
    value_cols = list(dict.fromkeys(stat.value for stat in stats))
    counts_df = rows.groupingSets(
        [[*keys, column] for column in value_cols], *keys, *value_cols
    ).count()
    mode_sql = (
        "(min(struct(-count, {x} AS value)) FILTER (WHERE {x} IS NOT NULL)).value"
    )
    return _aggregate(
        counts_df, keys, stats, {"nunique": "count({x})", "mode": mode_sql}
    )
