"""Exact-size splits and folds, deterministic for a given set of keys and seed."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldspar import DEFAULT_SEED
from foldspar.functions.rules import first_match
from foldspar.operators.ordering import random_order, with_group_position, with_position

TRAIN_VALID_TEST = {"train": 0.8, "valid": 0.1, "test": 0.1}


def _to_exact_fraction(fraction: float) -> Fraction:
    """Convert a float to an exact ratio to avoid floating-point errors such as 0.29 * 100 < 29."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A fraction must lie between 0 and 1, not {fraction}.")
    return Fraction(fraction).limit_denominator(100_000)


def _validate_fold_count(folds: int) -> None:
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {folds}.")


def random_split(
    df: DataFrame,
    key_col: str,
    fractions: Mapping[str, float],
    seed: int = DEFAULT_SEED,
    with_place: bool = False,
) -> DataFrame:
    """Add a `split` column that randomly assigns rows according to `fractions`.

    Split sizes are rounded down, and the last split gets the remaining rows. If `with_place` is
    set, also adds `position`, the row's zero-based index within its shuffled split.
    """
    if sum(map(_to_exact_fraction, fractions.values())) != 1:
        raise ValueError(f"Fractions must sum to 1: {dict(fractions)}")
    shuffled, row_count = with_position(df, random_order(key_col, seed))
    offsets = [
        0,
        *accumulate(
            int(_to_exact_fraction(fraction) * row_count)
            for fraction in fractions.values()
        ),
    ]
    position = F.col("position")
    split_rules = [
        (position >= offset, name, offset) for name, offset in zip(fractions, offsets)
    ][::-1]
    split_df = shuffled.withColumns(
        {
            "split": first_match(
                [(condition, name) for condition, name, _ in split_rules]
            ),
            "position": position
            - first_match(
                [(condition, offset) for condition, _, offset in split_rules]
            ),
        }
    )
    return split_df if with_place else split_df.drop("position")


def stratified_split(
    df: DataFrame,
    key_col: str,
    stratify_col: str,
    fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `split`: 'valid' for `fraction` of each stratum (to the nearest row), else 'train'."""
    numerator, denominator = _to_exact_fraction(fraction).as_integer_ratio()
    valid_size_sql = (
        f"({2 * numerator} * group_size + {denominator}) div {2 * denominator}"
    )
    shuffled = with_group_position(df, [stratify_col], random_order(key_col, seed))
    split_expr = F.expr(f"if(position < {valid_size_sql}, 'valid', 'train')")
    return shuffled.withColumn("split", split_expr).drop("position", "group_size")


def kfold(
    df: DataFrame,
    key_col: str,
    folds: int = 5,
    seed: int | None = DEFAULT_SEED,
    name: str = "fold",
) -> DataFrame:
    """Add a one-based fold column, assigned randomly or in key order if `seed` is None.

    For n rows, the first n mod `folds` folds each get one extra row.
    """
    _validate_fold_count(folds)
    ordered, row_count = with_position(
        df, [key_col] if seed is None else random_order(key_col, seed)
    )
    fold_size, remainder = divmod(row_count, folds)
    fold_sql = f"""CASE WHEN position < {remainder * (fold_size + 1)} THEN position div {fold_size + 1}
        ELSE (position - {remainder}) div {max(fold_size, 1)} END"""
    return ordered.withColumn(name, F.expr(f"int({fold_sql}) + 1")).drop("position")


def stratified_kfold(
    df: DataFrame,
    key_col: str,
    stratify_col: str,
    folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a one-based `fold` column, assigned round-robin over shuffled rows sorted by stratum.

    Fold sizes differ by at most one, both overall and within each stratum. Nulls form their own
    stratum.
    """
    _validate_fold_count(folds)
    ordered, _ = with_position(df, [stratify_col, *random_order(key_col, seed)])
    return ordered.withColumn("fold", F.expr(f"int(position % {folds}) + 1")).drop(
        "position"
    )


def split_where(
    df: DataFrame, condition: str, split_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `split_fn` to the rows matching the SQL `condition`.

    All other rows are kept, with nulls in the added columns.
    """
    unmatched = df.filter(f"({condition}) IS NOT TRUE")
    return split_fn(df.filter(condition)).unionByName(
        unmatched, allowMissingColumns=True
    )
