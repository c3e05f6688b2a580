"""Align, compare and blend numeric predictions.

Predictions are in long format: key columns, source identifier columns and `prediction`. A
source's prediction for a key is the mean of its non-null rows, so duplicate rows never increase
its weight.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldspar.functions.names import literal, quote
from foldspar.operators.aggregate import distinct_values
from foldspar.operators.columns import aggregate_columns
from foldspar.operators.joins import lookup
from foldspar.operators.metrics import regression_scores

# Errors and relative standard deviations below this are treated as floating-point noise from
# averaging identical values.
_ROUNDING_TOLERANCE = "1e-13"
# Each additional ensemble member doubles the number of subsets.
_MAX_SUBSET_MEMBERS = 10


def average_predictions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Average `prediction` by `keys`, omitting groups whose predictions are all null."""
    non_null_df = df.dropna(subset=["prediction"])
    return non_null_df.groupBy(*keys).agg(F.avg("prediction").alias("prediction"))


def _member_prediction_sql(source_col: str, member: str) -> str:
    return f"avg(prediction) FILTER (WHERE {quote(source_col)} = {literal(member)})"


def pivot_predictions(
    df: DataFrame,
    keys: Sequence[str],
    source_col: str,
    members: Sequence[str],
    how: str = "outer",
    prefix: str = "target_",
) -> DataFrame:
    """Pivot predictions to one column per ensemble member, using a single shuffle.

    Equivalent to joining the members' tables: "outer" keeps keys predicted by any member, and
    "inner" keeps keys predicted by all of them.
    """
    output_cols = [f"{prefix}{member}" for member in members]
    non_null_df = df.filter(F.col(source_col).isin(list(members))).dropna(
        subset=["prediction"]
    )
    wide_df = non_null_df.groupBy(*keys).agg(
        *[
            F.expr(f"{_member_prediction_sql(source_col, m)} AS {quote(name)}")
            for m, name in zip(members, output_cols)
        ]
    )
    return {
        "outer": wide_df,
        "inner": wide_df.dropna(subset=list(map(quote, output_cols))),
    }[how]


def average_sources(
    df: DataFrame, keys: Sequence[str], source_cols: Sequence[str], expected_count: int
) -> DataFrame:
    """Compute the unweighted mean across sources for keys present in all `expected_count` sources.

    A source with only null predictions for a key counts as present, but not in `sources_used`.
    """
    source_means_df = df.groupBy(*keys, *source_cols).agg(
        F.avg("prediction").alias("prediction")
    )
    blended_df = source_means_df.groupBy(*keys).agg(
        F.expr("avg(prediction) AS prediction"),
        F.expr("int(count(prediction)) AS sources_used"),
        F.expr("count(*) AS _present"),
    )
    return blended_df.filter(f"_present = {expected_count}").drop("_present")


def compute_source_rmse(
    predictions_df: DataFrame,
    labels_df: DataFrame,
    key: str,
    target_col: str,
    source_cols: Sequence[str],
) -> DataFrame:
    """Compute each source's `rmse` against `target_col` over the keys present in `labels_df`."""
    labelled_df = lookup(
        predictions_df, labels_df.select(key, target_col), [key], "inner"
    )
    return regression_scores(labelled_df, target_col, "prediction", source_cols).select(
        *source_cols, "rmse"
    )


def with_proportional_weights(
    members_df: DataFrame, score: Column, by: Sequence[str]
) -> DataFrame:
    """Add `weight` as `score` divided by its group total, or null if the total is zero."""
    total = F.sum(score).over(Window.partitionBy(*by))
    return members_df.withColumn("weight", F.try_divide(score, total))


def with_inverse_error_weights(errors_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add `weight` proportional to 1 / `rmse`, dropping members with effectively zero error."""
    return with_proportional_weights(
        errors_df.filter(f"rmse > {_ROUNDING_TOLERANCE}"), F.expr("1 / rmse"), by
    )


def compute_column_weights(
    wide_df: DataFrame, member_cols: Sequence[str], target_col: str
) -> dict[str, float]:
    """Compute weights for `member_cols`, inversely proportional to RMSE against `target_col`.

    If any members have zero error, they split the entire weight equally.
    """
    errors = aggregate_columns(
        wide_df, member_cols, f"sqrt(avg(pow({{x}} - {quote(target_col)}, 2)))"
    )
    has_zero_error = any(not error for (error,) in errors.values())
    scores = {
        name: float(not e) if has_zero_error else 1 / e for name, (e,) in errors.items()
    }
    return {name: score / sum(scores.values()) for name, score in scores.items()}


def weighted_sum(
    predictions_df: DataFrame,
    weights_df: DataFrame,
    keys: Sequence[str],
    source_cols: Sequence[str],
) -> DataFrame:
    """Compute the weighted sum of `prediction` per key, ignoring missing predictions.

    `weight_present` is the total weight of the sources present for the key, and `renormalised`
    is the weighted sum divided by that total.
    """
    weighted_df = lookup(
        predictions_df, weights_df.select(*source_cols, "weight"), source_cols, "inner"
    )
    return weighted_df.groupBy(*keys).agg(
        F.expr("sum(weight * prediction) AS prediction"),
        F.expr("sum(weight) AS weight_present"),
        F.expr("try_divide(sum(weight * prediction), sum(weight)) AS renormalised"),
    )


def compute_subset_rmse(
    wide_df: DataFrame, member_cols: Sequence[str], target_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute the `rmse` of the unweighted mean of every non-empty subset of `member_cols`.

    A single aggregation scores all subsets, each over the rows where all its members are
    non-null. In the output, `scored` counts those rows and `members` labels the subset as `a+b`.
    """
    if len(member_cols) > _MAX_SUBSET_MEMBERS:
        raise ValueError(
            f"Cannot score all subsets of more than {_MAX_SUBSET_MEMBERS} members."
        )

    def build_metrics_sql(subset: Sequence[str]) -> str:
        error = f"(({' + '.join(map(quote, subset))}) / {len(subset)} - {quote(target_col)})"
        return f"""named_struct('members', {literal('+'.join(subset))},
            'member_count', {len(subset)}, 'scored', count({error}),
            'rmse', sqrt(try_divide(sum({error} * {error}), count({error}))))"""

    sizes = range(1, len(member_cols) + 1)
    metric_exprs = [
        build_metrics_sql(subset)
        for size in sizes
        for subset in combinations(sorted(member_cols), size)
    ]
    metrics_df = wide_df.groupBy(*by).agg(
        F.expr(f"array({', '.join(metric_exprs)}) AS _subsets")
    )
    return metrics_df.select(*by, F.inline("_subsets")).filter("scored > 0")


def pairwise_correlations(
    df: DataFrame, key: str, source_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute the Pearson `correlation` of each pair of sources over their common keys.

    `{source_col}_a` and `{source_col}_b` identify the pair in sorted order, and `shared` counts
    the common keys. The correlation is null if either source is constant. Predictions are
    pivoted to one row per key to avoid a self-join.
    """
    members = distinct_values(df, source_col) or [None]
    predictions_expr = F.expr(
        f"array({', '.join(_member_prediction_sql(source_col, m) for m in members)}) AS _values"
    )
    wide_df = df.groupBy(*by, key).agg(predictions_expr)

    def build_correlation_sql(index: int) -> str:
        pair = f"(_values[{index}], _value)"
        stddevs = {
            axis: f"sqrt(regr_s{axis}{axis}{pair} / regr_count{pair})" for axis in "xy"
        }
        has_variance = " AND ".join(
            f"{stddev} > {_ROUNDING_TOLERANCE} * abs(regr_avg{axis}{pair})"
            for axis, stddev in stddevs.items()
        )
        r = f"regr_sxy{pair} / sqrt(regr_sxx{pair} * regr_syy{pair})"
        return f"named_struct('shared', regr_count{pair}, 'correlation', if({has_variance}, {r}, NULL))"

    matrix_df = (
        wide_df.select(*by, "_values", F.posexplode("_values").alias("_a", "_value"))
        .groupBy(*by, "_a")
        .agg(
            F.expr(
                f"array({', '.join(map(build_correlation_sql, range(len(members))))}) AS _row"
            )
        )
        .select(*by, "_a", F.posexplode("_row").alias("_b", "_cell"))
    )
    names_sql = f"CAST(array({', '.join(map(literal, members))}) AS array<string>)"
    return matrix_df.filter("_a < _b AND _cell.shared > 0").selectExpr(
        *map(quote, by),
        *[f"{names_sql}[_{s}] AS {quote(f'{source_col}_{s}')}" for s in "ab"],
        "_cell.*",
    )
