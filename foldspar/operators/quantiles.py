"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldspar.functions.names import double_array_sql, literal, quote
from foldspar.operators.joins import lookup
from foldspar.operators.ordering import cumulative_counts
from foldspar.runtime import measured, has_small_inputs

# The sketch's relative rank error is at most 1 / accuracy; brackets allow three times that.
_SKETCH_ACCURACY = 1_000
_BRACKET_MARGIN = 3 / _SKETCH_ACCURACY


def _clamp_to_brackets(
    values_df: DataFrame, by: Sequence[str], fractions: Sequence[float]
) -> DataFrame:
    """Clamp values to narrow intervals (brackets) around the requested quantiles.

    Clamping preserves order and leaves values inside a bracket unchanged, so the quantiles stay
    exact. About 98% of the values become duplicates, which are aggregated before the shuffle.
    """
    edge_fractions = [
        min(max(fraction + sign * _BRACKET_MARGIN, 0.0), 1.0)
        for fraction in sorted(fractions)
        for sign in (-1, 1)
    ]
    brackets_df = (
        values_df.groupBy(*by)
        .agg(
            F.percentile_approx("_value", edge_fractions, _SKETCH_ACCURACY).alias(
                "_edges"
            ),
            F.count("*").alias("_rows"),
        )
        .filter(f"_rows >= {2 * _SKETCH_ACCURACY}")
        .drop("_rows")
    )
    when_clauses = " ".join(
        f"WHEN _value <= _edges[{i + 1}] THEN greatest(_value, _edges[{i}])"
        for i in range(0, len(edge_fractions), 2)
    )
    clamp_sql = f"CASE WHEN _edges IS NULL THEN _value {when_clauses} ELSE element_at(_edges, -1) END"
    joined_df = lookup(values_df, measured(brackets_df), by, match_nulls=True)
    return joined_df.selectExpr(*map(quote, by), f"{clamp_sql} AS _value")


def _interpolation_sql(fraction: float) -> str:
    position = f"{literal(float(fraction))} * (total - 1)"
    lower = f"max(_value) FILTER (WHERE below <= floor({position}))"
    upper = f"max(_value) FILTER (WHERE below <= ceil({position}))"
    return f"{lower} + ({upper} - {lower}) * max({position} % 1)"


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    fractions: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return `column_name` and `quantiles` (one per fraction) for each group and column with data.

    Quantile q is the value at position q(n - 1) of the sorted non-null values, with linear
    interpolation. Unlike `percentile`, this never collects a group's values in one task.
    """
    group_cols = [*by, "_column"]
    values_df = df.selectExpr(
        *map(quote, by), f"posexplode({double_array_sql(columns)}) AS (_column, _value)"
    ).filter("_value IS NOT NULL")
    if not has_small_inputs(df):
        values_df = _clamp_to_brackets(values_df, group_cols, fractions)
    quantiles = F.expr(
        f"array({', '.join(map(_interpolation_sql, fractions))}) AS quantiles"
    )
    quantiles_df = (
        cumulative_counts(values_df, group_cols, "_value")
        .groupBy(*group_cols)
        .agg(quantiles)
    )
    column_name = F.expr(
        f"array({', '.join(map(literal, columns))})[_column] AS column_name"
    )
    return quantiles_df.select(*by, column_name, "quantiles")
