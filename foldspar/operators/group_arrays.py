"""Vectorised statistics for many small groups, computed from each partition's sorted columns.

Spark's built-in aggregates sort the rows twice and box every collected value. On millions of
rows, that is several times more expensive than sorting each column once as an array.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_SUMMABLE_TYPES = ("tinyint", "smallint", "int", "double")
_DISCRETE_TYPES = ("tinyint", "smallint", "int", "bigint", "string", "boolean", "date")
# Fall back to Spark for bigint sums (possible overflow) and equality on doubles (0.0 vs. -0.0).
_SUPPORTED_TYPES = {
    "sum": _SUMMABLE_TYPES,
    **dict.fromkeys(
        ["mean", "std", "skew", "median", "approx_median"], (*_SUMMABLE_TYPES, "bigint")
    ),
    **dict.fromkeys(["count", "min", "max"], (*_DISCRETE_TYPES, "double")),
    **dict.fromkeys(["nunique", "mode"], _DISCRETE_TYPES),
}

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def supports_array_stats(
    df: DataFrame, keys: Sequence[str], stats: Sequence[tuple[str, str]]
) -> bool:
    """Return whether `array_stats` supports the key types and every (function, column) pair."""
    dtypes = dict(df.dtypes)
    return all(dtypes.get(key) in _DISCRETE_TYPES for key in keys) and all(
        dtypes[column] in _SUPPORTED_TYPES[function] for function, column in stats
    )


def array_stats(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    stats: Sequence[tuple[str, str]],
    schema: StructType,
) -> DataFrame:
    """Return each group's keys and (function, column) statistics, named according to `schema`.

    Each group must be contained in one partition, and each partition must fit in task memory.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        group_ids = np.zeros(table.num_rows, np.int64)
        for key in keys:
            codes = table[key].combine_chunks().dictionary_encode().indices.to_numpy()
            composite_codes = group_ids * table.num_rows + codes
            _, first_indices, group_ids = np.unique(
                composite_codes, return_index=True, return_inverse=True
            )
        results = {}
        for column in dict.fromkeys(column for _, column in stats):
            sorted_groups = _SortedGroups(
                table[column].combine_chunks(), group_ids, len(first_indices)
            )
            results |= {
                stat: getattr(sorted_groups, stat[0])()
                for stat in stats
                if stat[1] == column
            }
        columns = [
            *(table[key].take(first_indices) for key in keys),
            *(results[stat] for stat in stats),
        ]
        yield from pa.table(columns, names=schema.names).to_batches()

    return partitioned_df.mapInArrow(aggregate_partition, schema)


class _SortedGroups:
    """A column's non-null values sorted by group and value, with one method per statistic."""

    def __init__(self, column: pa.Array, group_ids: np.ndarray, group_count: int):
        if column.null_count:
            group_ids = group_ids[column.is_valid().to_numpy(zero_copy_only=False)]
        encoded = column.drop_null().dictionary_encode()
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        ranks = np.empty(len(order), np.int64)
        ranks[order] = np.arange(len(order))
        self.distinct = encoded.dictionary.take(order)
        self.cells = np.sort(group_ids << 32 | ranks[encoded.indices.to_numpy()])
        self.groups, self.ranks = self.cells >> 32, self.cells & 0xFFFFFFFF
        self.sizes = np.bincount(self.groups, minlength=group_count)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def _at(self, offsets: np.ndarray | int) -> pa.Array:
        indices = pa.array(self.starts + offsets, mask=self.sizes == 0)
        return self.distinct.take(pa.array(self.ranks).take(indices))

    def _number_at(self, offsets: np.ndarray | int) -> np.ndarray:
        return self._at(offsets).fill_null(0).to_numpy().astype(float)

    def _numbers(self) -> np.ndarray:
        return self.distinct.to_numpy()[self.ranks]

    def _totals(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.groups, values, len(self.sizes)).astype(float)

    def _spread(self) -> tuple[np.ndarray, np.ndarray]:
        """Return deviations from the group mean and each group's sample standard deviation."""
        values = self._numbers()
        centred = values - (self._totals(values) / self.sizes.clip(1))[self.groups]
        return centred, np.sqrt(
            self._totals(centred * centred) / (self.sizes - 1).clip(1)
        )

    def _tie_starts(self) -> np.ndarray:
        return np.flatnonzero(np.diff(self.cells, prepend=-1))

    def count(self) -> pa.Array:
        return pa.array(self.sizes)

    def sum(self) -> pa.Array:
        if pa.types.is_floating(self.distinct.type):
            return pa.array(self._totals(self._numbers()))
        prefix_sums = np.append(0, np.cumsum(self._numbers(), dtype=np.int64))
        return pa.array(
            prefix_sums[self.starts + self.sizes] - prefix_sums[self.starts]
        )

    def min(self) -> pa.Array:
        return self._at(0)

    def max(self) -> pa.Array:
        return self._at(self.sizes - 1)

    def mean(self) -> pa.Array:
        return pa.array(
            self._totals(self._numbers()) / self.sizes.clip(1), mask=self.sizes == 0
        )

    def median(self) -> pa.Array:
        middle_sum = self._number_at((self.sizes - 1) // 2) + self._number_at(
            self.sizes // 2
        )
        return pa.array(middle_sum / 2, mask=self.sizes == 0)

    approx_median = median

    def std(self) -> pa.Array:
        return pa.array(self._spread()[1], mask=self.sizes < 2)

    def skew(self) -> pa.Array:
        (centred, std), n = self._spread(), self.sizes.clip(3)
        low = self._number_at(0)
        high = self._number_at(self.sizes - 1)
        # NaN sorts last and is treated as equal to itself, matching Spark semantics.
        is_constant = (low == high) | np.isnan(low) | (std < 1e-9)
        cubed_zscore_sum = (
            self._totals(centred * (centred * centred))
            / np.where(is_constant, 1, std) ** 3
        )
        return pa.array(
            np.where(is_constant, 0, cubed_zscore_sum * n / (n - 1) / (n - 2)),
            mask=self.sizes < 3,
        )

    def nunique(self) -> pa.Array:
        return pa.array(
            np.bincount(self.groups[self._tie_starts()], minlength=len(self.sizes))
        )

    def mode(self) -> pa.Array:
        run_starts = self._tie_starts()
        group_ids = self.groups[run_starts]
        run_lengths = np.diff(run_starts, append=len(self.cells))
        max_run_lengths = np.zeros_like(self.sizes)
        mode_indices = np.full_like(self.sizes, len(self.cells))
        np.maximum.at(max_run_lengths, group_ids, run_lengths)
        is_mode = run_lengths == max_run_lengths[group_ids]
        np.minimum.at(mode_indices, group_ids[is_mode], run_starts[is_mode])
        return self._at(mode_indices - self.starts)
