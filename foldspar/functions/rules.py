"""Conditional values, buckets and indicators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(
    rules: Sequence[tuple[Column, object]], default: object = None
) -> Column:
    """Return the result of the first matching rule. Null conditions are treated as false."""
    case_expr = F.when(*rules[0])
    for condition, result in rules[1:]:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(default)


def matching_rule_index(rules: Sequence[tuple[Column, object]]) -> Column:
    """Return the 1-based index of the first matching rule, or `len(rules) + 1` if none match."""
    indexed_rules = [
        (condition, index) for index, (condition, _) in enumerate(rules, 1)
    ]
    return first_match(indexed_rules, len(rules) + 1)


def bucket_index(value: Column, edges: Sequence[float]) -> Column:
    """Count the edges strictly below `value`, so each bucket includes its upper edge."""
    return reduce(add, [(value > edge).cast("int") for edge in edges])


def indicator_array(index: Column, width: int) -> Column:
    """One-hot encode `index` into `width` elements. All zeros if out of range; null if null."""
    zero = F.lit(0)
    one_hot = F.concat(
        F.array_repeat(zero, index),
        F.array(F.lit(1)),
        F.array_repeat(zero, width - 1 - index),
    )
    in_range = index.between(0, width - 1)
    return F.when(in_range, one_hot).when(~in_range, F.array_repeat(zero, width))


def clip_negative(value: Column) -> Column:
    """Clip negative values to zero. Unlike `greatest`, this preserves nulls."""
    return F.when(value < 0, 0.0).otherwise(value)
