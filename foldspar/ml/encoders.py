"""Encoders that store their fitted state in a lookup table, since it grows with the data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldspar.functions.names import column_label, literal, quote
from foldspar.ml.base import SavableModel, SimpleEstimator
from foldspar.operators.aggregate import (
    Stat,
    category_conditions,
    column_stats,
    distinct_values,
    pivot_stats,
    summarize,
)
from foldspar.operators.columns import column_ranges
from foldspar.operators.joins import lookup
from foldspar.operators.ordering import with_position
from foldspar.runtime import measured, measured_if_large


@dataclass(eq=False)
class LabelModel(SavableModel):
    """Label-encodes `column` into `output`. Null and unseen values map to null."""

    column: str
    output: str
    mapping: DataFrame

    def _transform(self, df: DataFrame) -> DataFrame:
        return lookup(df, self.mapping, [self.column])

    def decode(self, df: DataFrame) -> DataFrame:
        """Restore `column` from the codes in `output`."""
        return lookup(df.drop(self.column), self.mapping, [self.output])


@dataclass(eq=False)
class LabelEncoder(SimpleEstimator):
    """Assigns zero-based codes to a column's distinct non-null values, in sorted order.

    There is no cardinality limit. With `rarest_first`, the order is by ascending frequency, then
    by value.
    """

    column: str
    output: str
    rarest_first: bool = False

    def _fit(self, df: DataFrame) -> LabelModel:
        values = df.select(self.column).dropna()
        if self.rarest_first:
            counts = values.groupBy(self.column).agg(F.expr("count(*) AS _uses"))
            mapping = with_position(counts, ["_uses", self.column], self.output)[
                0
            ].drop("_uses")
        else:
            mapping, _ = with_position(values.distinct(), [self.column], self.output)
        return LabelModel(self.column, self.output, measured_if_large(mapping))


@dataclass(eq=False)
class ClassStatsModel(SavableModel):
    """Adds each group's `{class}_{statistic}` columns. Null and unseen groups get nulls.

    Columns that were constant across all groups are stored in `constants` instead of `table`.
    """

    group: str
    statistics: list[str]
    table: DataFrame
    constants: dict[str, float]

    def _transform(self, df: DataFrame) -> DataFrame:
        return lookup(df, self.table, [self.group])

    def for_classes(self, classes: Sequence[str]) -> ClassStatsModel:
        """Return a copy with a fixed schema containing every statistic for exactly `classes`."""
        names = [
            f"{column_label(c)}_{statistic}"
            for c in classes
            for statistic in self.statistics
        ]
        existing = set(self.table.columns)
        columns = [
            (
                quote(n)
                if n in existing
                else f"{literal(self.constants.get(n, 0.0))} AS {quote(n)}"
            )
            for n in names
        ]
        return replace(
            self, table=self.table.selectExpr(quote(self.group), *columns), constants={}
        )


@dataclass(eq=False)
class ClassStatsEncoder(SimpleEstimator):
    """Target-encodes each group with its per-class training mean and median, 0 for absent classes.

    The statistics depend on the labels. To avoid target leakage in cross-validation, put this
    encoder in the pipeline that is fitted per fold.
    """

    group: str
    label: str
    columns: Sequence[str]
    with_counts: bool = False

    def _fit(self, df: DataFrame) -> ClassStatsModel:
        stats = column_stats(
            self.columns, ["mean", "median"], "{column}_{function}_tenc"
        )
        if self.with_counts:
            stats.append(Stat("count_tenc", "count", "1"))
        stats_df = measured(summarize(df, [self.group, self.label], stats))
        classes = category_conditions(self.label, distinct_values(stats_df, self.label))
        pivot_aggs = pivot_stats(
            [Stat(stat.name, "max", quote(stat.name)) for stat in stats], classes
        )
        table = (
            summarize(stats_df, [self.group], pivot_aggs)
            if pivot_aggs
            else stats_df.select(self.group)
        )
        ranges = column_ranges(table, [agg.name for agg in pivot_aggs])
        constants = {name: low for name, (low, high) in ranges.items() if low == high}
        names = [stat.name for stat in stats]
        return ClassStatsModel(self.group, names, table.drop(*constants), constants)
