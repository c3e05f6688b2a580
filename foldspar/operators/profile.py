"""Column profiling and univariate feature scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldspar.functions.names import literal, quote
from foldspar.operators.columns import column_ranges
from foldspar.operators.quantiles import exact_quantiles
from foldspar.runtime import small_table

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
_QUARTILE_COLUMNS = [
    f"quantiles[{index}] AS {name}" for index, name in enumerate(_QUARTILES)
]


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply named SQL aggregates to each numeric column in one pass; `{x}` is the placeholder."""

    def struct_sql(column: str) -> str:
        value_sql = f"double({quote(column)})"
        fields = [
            f"'{name}', {sql.format(x=value_sql)}" for name, sql in aggregates.items()
        ]
        return f"named_struct('column_name', {literal(column)}, {', '.join(fields)})"

    records = F.expr(f"array({', '.join(map(struct_sql, columns))}) AS _records")
    return df.groupBy(*by).agg(records).select(*by, F.inline("_records"))


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each numeric column's count, mean, sample stddev, min, max and exact quartiles."""
    stats_df = _aggregate_per_column(
        df,
        columns,
        {
            "value_count": "count({x})",
            "mean": "avg({x})",
            "std": "stddev_samp({x})",
            "minimum": "min({x})",
            "maximum": "max({x})",
        },
    )
    quartiles_df = exact_quantiles(df, columns, list(_QUARTILES.values()))
    return stats_df.join(quartiles_df, "column_name", "left").selectExpr(
        "column_name",
        "value_count",
        "mean",
        "std",
        "minimum",
        *_QUARTILE_COLUMNS,
        "maximum",
    )


def describe_approx(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact counts and ranges, and approximate quartiles and distinct counts, in one pass.

    Quartile rank error is at most 0.02% of the rows. Distinct count error is typically under 1%.
    """
    fractions_sql = ", ".join(map(str, _QUARTILES.values()))
    sketch_sql = "hll_sketch_agg(if({x} IS NULL, NULL, xxhash64({x})), 14)"
    stats_df = _aggregate_per_column(
        df,
        columns,
        {
            "value_count": "count({x})",
            "null_count": "count(*) - count({x})",
            "distinct_estimate": f"hll_sketch_estimate({sketch_sql})",
            "minimum": "min({x})",
            "quantiles": f"percentile_approx({{x}}, array({fractions_sql}), 5000)",
            "maximum": "max({x})",
        },
    )
    leading_cols = ["column_name", "value_count", "null_count", "distinct_estimate"]
    return stats_df.selectExpr(*leading_cols, "minimum", *_QUARTILE_COLUMNS, "maximum")


def profile_counts(df: DataFrame) -> DataFrame:
    """Compute `row_count`, `null_count` and the exact `distinct_count` per column in one scan.

    Each cell is unpivoted to a row with one field per data type. Using `count_distinct` on all
    columns would instead shuffle a full-width copy of the row per cell.
    """
    value_cols = {
        dtype: f"_value{i}"
        for i, dtype in enumerate(dict.fromkeys(dict(df.dtypes).values()))
    }
    stack_rows = [
        ", ".join(
            [
                str(i),
                *(
                    quote(column) if dtype == col_dtype else "NULL"
                    for dtype in value_cols
                ),
            ]
        )
        for i, (column, col_dtype) in enumerate(df.dtypes)
    ]
    fields = ["_column", *value_cols.values()]
    unpivoted_df = df.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({', '.join(fields)})"
    )
    is_null_sql = " AND ".join(
        f"{value_col} IS NULL" for value_col in value_cols.values()
    )
    counts_df = (
        unpivoted_df.groupBy(*fields)
        .count()
        .groupBy("_column")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr(f"sum(if({is_null_sql}, count, 0)) AS null_count"),
            F.expr(f"count_if(NOT ({is_null_sql})) AS distinct_count"),
        )
    )
    names_df = small_table(
        df.sparkSession, enumerate(df.columns), "_column int, column_name string"
    )
    return names_df.join(counts_df, "_column", "left").drop("_column").fillna(0)


def histograms(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Compute an equal-width histogram per column, keeping empty bins; skip all-null columns.

    A value on an edge goes to the higher bin, and the maximum to the last. The range of a
    constant column is widened by 0.5 on each side.
    """
    ranges = {
        column: (
            (low - 0.5, 1.0) if low == high else (float(low), float(high) - float(low))
        )
        for column, (low, high) in column_ranges(df, columns).items()
        if low is not None
    }
    bins_df = small_table(
        df.sparkSession,
        [
            (col_index, column, i, low + i * width / bins, low + (i + 1) * width / bins)
            for col_index, (column, (low, width)) in enumerate(ranges.items())
            for i in range(bins)
        ],
        "_column int, column_name string, bin int, lower_edge double, upper_edge double",
    )
    # The epsilon stops floating-point error from pushing a value on an edge into the lower bin.
    bin_exprs = [
        f"int({bins} * ({quote(column)} - {literal(low)}) / {literal(width)} + 1e-9)"
        for column, (low, width) in ranges.items()
    ]
    counts_df = (
        df.selectExpr(f"posexplode(CAST(array({', '.join(bin_exprs)}) AS array<int>))")
        .filter("col IS NOT NULL")
        .groupBy(F.expr("pos AS _column"), F.expr(f"least(col, {bins - 1}) AS bin"))
        .agg(F.expr("count(*) AS value_count"))
    )
    return bins_df.join(counts_df, ["_column", "bin"], "left").selectExpr(
        "column_name",
        "bin",
        "lower_edge",
        "upper_edge",
        "coalesce(value_count, 0) AS value_count",
    )


def anova_scores(df: DataFrame, columns: Sequence[str], label_col: str) -> DataFrame:
    """Compute each numeric column's one-way ANOVA F-statistic against `label_col`, skipping nulls.

    `f_score` is null if there are fewer than two classes or the within-class variance is zero.
    """
    # Merging partial variances introduces rounding error even if all values are equal.
    variance_sql = "if(min({x}) = max({x}), 0D, var_pop({x}))"
    aggregates = {"_n": "count({x})", "_mean": "avg({x})", "_variance": variance_sql}
    class_stats_df = _aggregate_per_column(
        df.dropna(subset=[label_col]), columns, aggregates, by=[label_col]
    )
    window = Window.partitionBy("column_name")
    grand_mean = F.try_divide(
        F.expr("sum(_n * _mean)").over(window), F.sum("_n").over(window)
    )
    sum_squares_df = (
        class_stats_df.withColumn("_overall", grand_mean)
        .groupBy("column_name")
        .agg(
            F.expr("sum(_n) AS value_count"),
            F.expr("int(count_if(_n > 0)) AS class_count"),
            F.expr("sum(_n * pow(_mean - _overall, 2)) AS _between"),
            F.expr("sum(_n * _variance) AS _within"),
        )
    )
    names_df = small_table(df.sparkSession, zip(columns), "column_name string")
    return names_df.join(sum_squares_df, "column_name", "left").selectExpr(
        "column_name AS feature",
        "coalesce(value_count, 0) AS value_count",
        "coalesce(class_count, 0) AS class_count",
        "try_divide(_between * (value_count - class_count), _within * (class_count - 1)) f_score",
    )
