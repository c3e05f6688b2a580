"""Expressions for per-row arrays of class scores and model outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldspar.functions.names import quote


def has_score(columns: Sequence[str]) -> Column:
    """Check whether at least one score column is non-null."""
    return F.coalesce(*columns).isNotNull()


def score_array(columns: Sequence[str]) -> Column:
    """Combine per-class score columns into an array, replacing nulls with zero."""
    return F.expr(
        "array(" + ", ".join(f"coalesce({quote(c)}, 0D)" for c in columns) + ")"
    )


def array_sum(values: Column) -> Column:
    """Sum a numeric array."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def normalize_scores(scores: Column) -> Column:
    """Normalize scores to sum to one. Returns null unless their sum is positive."""

    def normalize(values: Column) -> Column:
        return F.aggregate(
            values,
            F.lit(0.0),
            lambda total, score: total + score,
            lambda total: F.when(
                total > 0, F.transform(values, lambda score: score / total)
            ),
        )

    # Reference `scores` only once so Spark can skip it for rows that do not use the result.
    return F.transform(F.array(scores), normalize)[0]


def argmax(scores: Column) -> Column:
    """Return the 0-based index of the highest score, taking the first on ties."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def argmax_label(scores: Column, classes: Sequence[str]) -> Column:
    """Return the class with the highest score, taking the first on ties."""
    return F.get(F.lit(list(classes)), argmax(scores))


def quantize_score(value: Column) -> Column:
    """Scale `value` by 1e9 and round, so sums that differ only by floating-point error tie."""
    return F.rint(value * 1e9)
