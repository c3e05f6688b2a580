"""Training data for estimators: key columns, a `features` vector and a numeric `label`."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from contextvars import ContextVar
from typing import NamedTuple, TypeVar

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldspar.functions.names import literal, quote
from foldspar.operators.aggregate import distinct_values
from foldspar.operators.columns import numeric_columns
from foldspar.operators.joins import attach_features
from foldspar.runtime import (
    checkpoint,
    fits_broadcast,
    map_concurrently,
    measured,
    run_concurrently,
    should_broadcast,
)

T = TypeVar("T")
R = TypeVar("R")

# Feature values per task. Training makes hundreds of passes over the data, so a task must be
# large enough to justify its scheduling overhead, yet small enough for its rows to stay cached.
_LEAST_CELLS, _MOST_CELLS = 500_000, 16_000_000
# Tree training caches four bytes per value, plus a per-row overhead of about 50 values.
_LEAST_TREE_CELLS = 2_000_000
_MOST_TREE_CELLS = 50_000_000
_ROW_CELLS = 50
# Cache budget in values per core, shared by all concurrent fits.
_CORE_CELLS = 120_000_000
_MAX_CONCURRENT_FITS = 18

_fit_concurrency = ContextVar("fits_side_by_side", default=1)


class TrainingSet(NamedTuple):
    """The encoded `rows`, their fitted `encoder`, and the class names in label order."""

    rows: DataFrame
    encoder: Model
    classes: list[str]
    partitions: int


def class_label(target: str, classes: Sequence[str]) -> Column:
    """Return `label`: the target's index in `classes` or null, with class names as metadata."""
    index = f"nullif(array_position(array({', '.join(map(literal, classes))}), {quote(target)}), 0)"
    metadata = {"ml_attr": {"type": "nominal", "vals": list(classes)}}
    return F.expr(f"double({index} - 1)").alias("label", metadata=metadata)


def class_names(df: DataFrame) -> list[str]:
    """Return the class names from the `label` metadata, or an empty list for regression."""
    return df.schema["label"].metadata.get("ml_attr", {}).get("vals", [])


def checkpoint_by_keys(
    df: DataFrame, keys: Sequence[str], partitions: int
) -> DataFrame:
    """Checkpoint `df` in balanced partitions, hash-partitioned and sorted by `keys`.

    MLlib samples per partition, so this makes a fit independent of the file layout
    and makes recovery from executor loss deterministic.
    """
    return checkpoint(df.repartition(partitions, *keys).sortWithinPartitions(*keys))


def join_to_checkpoint(
    data: TrainingSet, features: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join a narrow `features` table to the checkpointed rows, preserving partitioning and order.

    The table is broadcast when memory allows, to avoid shuffling the existing feature vectors.
    """
    features = measured(features)
    if fits_broadcast(features) or should_broadcast(features, data.rows):
        return checkpoint(attach_features(data.rows, [F.broadcast(features)], keys))
    return checkpoint_by_keys(
        attach_features(data.rows, [features], keys), keys, data.partitions
    )


def _estimate_cached_cells(df: DataFrame, num_rows: int) -> int:
    """Estimate the cache size, in feature values, of a fit on `num_rows` rows of `df`."""
    metadata = (
        df.schema["features"].metadata.get("ml_attr", {})
        if "features" in df.columns
        else {}
    )
    return max(num_rows, 1) * (metadata.get("num_attrs", len(df.columns)) + _ROW_CELLS)


def own_cores(df: DataFrame) -> float:
    """Return the number of cores available to each fit at the current concurrency."""
    return df.sparkSession.sparkContext.defaultParallelism / _fit_concurrency.get()


def choose_fit_concurrency(df: DataFrame, num_rows: int | None = None) -> int:
    """Choose how many fits on `df` to run concurrently. Pass `num_rows` to avoid a count.

    A single fit leaves cores idle between its many short jobs, but each fit caches its own data.
    """
    cells = _estimate_cached_cells(df, df.count() if num_rows is None else num_rows)
    max_cached_fits = int(own_cores(df) * _CORE_CELLS / cells)
    return max(min(max_cached_fits, _MAX_CONCURRENT_FITS // _fit_concurrency.get()), 1)


def cache_headroom_per_row(df: DataFrame, num_rows: int, copies: int) -> float:
    """Return how many more values per row a fit can cache, given `copies` copies of its data."""
    return (
        own_cores(df) * _CORE_CELLS - copies * _estimate_cached_cells(df, num_rows)
    ) / max(num_rows, 1)


def with_fit_concurrency(
    function: Callable[[T], R], concurrency: int
) -> Callable[[T], R]:
    """Wrap `function` so that its fits budget resources for `concurrency` simultaneous calls."""
    total_concurrency = _fit_concurrency.get() * max(concurrency, 1)

    def wrapper(item: T) -> R:
        token = _fit_concurrency.set(total_concurrency)
        try:
            return function(item)
        finally:
            _fit_concurrency.reset(token)

    return wrapper


def map_fits(df: DataFrame, fit: Callable[[T], R], items: Sequence[T]) -> list[R]:
    """Call `fit`, which trains on `df`, per item, in as few balanced batches as memory allows."""
    num_batches = max(math.ceil(len(items) / choose_fit_concurrency(df)), 1)
    concurrency = math.ceil(len(items) / num_batches)
    return map_concurrently(
        df.sparkSession, with_fit_concurrency(fit, concurrency), items, concurrency
    )


def choose_tree_task_count(df: DataFrame, num_rows: int, cores: float) -> int:
    """Choose the task count for training trees on `num_rows` rows of `df` with the given cores.

    At each tree level, every task shuffles a histogram per node and feature regardless of its row
    count. Tasks therefore outnumber cores only when their rows would not otherwise stay cached.
    """
    cells = _estimate_cached_cells(df, num_rows)
    parallel_tasks = min(max(math.ceil(cores), 2), cells // _LEAST_TREE_CELLS)
    return max(parallel_tasks, math.ceil(cells / _MOST_TREE_CELLS))


def _partition_count(cells: int, cores: int) -> int:
    return max(min(cores, cells // _LEAST_CELLS), math.ceil(cells / _MOST_CELLS), 1)


def training_set(
    df: DataFrame,
    keys: Sequence[str],
    target: str,
    encoder: Estimator,
    train_filter: str = "true",
    carry: Sequence[str] = (),
    num_features: int | None = None,
) -> TrainingSet:
    """Fit `encoder` on the rows matching `train_filter`, then encode all rows, labelled or not.

    A numeric `target` means regression; any other type means classification, with classes indexed
    in code point order. Pass `num_features` if it differs substantially from the column count.
    """
    train_df = df.filter(train_filter)
    is_regression = target in numeric_columns(df)
    model, classes, (num_rows, num_train_rows) = run_concurrently(
        df.sparkSession,
        lambda: encoder.fit(train_df),
        lambda: [] if is_regression else distinct_values(train_df, target),
        lambda: df.selectExpr("count(*)", f"count_if({train_filter})").first(),
    )
    if not num_train_rows:
        raise ValueError(f"There are no rows to learn {target} from.")
    label = (
        class_label(target, classes)
        if classes
        else F.expr(f"double({quote(target)}) label")
    )
    encoded = model.transform(df)
    vector_columns = [column for column, dtype in encoded.dtypes if dtype == "vector"]
    output_df = encoded.select(
        *dict.fromkeys([*keys, *carry, target, *vector_columns]), label
    )
    cores = df.sparkSession.sparkContext.defaultParallelism
    partitions = _partition_count(num_rows * (num_features or len(df.columns)), cores)
    return TrainingSet(
        checkpoint_by_keys(output_df, keys, partitions), model, classes, partitions
    )
