"""Skew-tolerant joins between fact tables and lookup tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldspar.functions.names import quote
from foldspar.runtime import (
    fits_broadcast,
    has_small_inputs,
    shuffle_partitions,
    should_broadcast,
)

# Minimum support accepted by Spark's `freqItems`.
_MIN_SUPPORT = 1e-4
# Minimum rows per salt; fewer rows do not justify a separate partition.
_MIN_SALT_ROWS = 100
# Maximum joined cells (rows x columns) sorted per task, to avoid spilling.
_TASK_CELLS = 16_000_000
# Bloom filter sizing: keys per 64-bit word, and a word limit that keeps it broadcastable.
_KEYS_PER_WORD, _MOST_WORDS = 6, 1 << 21


def _key_hash_sql(keys: Iterable[str]) -> str:
    return f"xxhash64({', '.join(map(quote, keys))})"


def _in_hashes_sql(expression: str, hashes: Iterable[int]) -> str:
    return f"{expression} IN ({', '.join(f'{value}L' for value in hashes) or 'NULL'})"


def compute_hot_key_salts(
    facts: DataFrame,
    key_sets: Sequence[Sequence[str]],
    num_partitions: int | None = None,
) -> list[dict[int, int]]:
    """Return a mapping of hot key hash to salt count for each set of key columns.

    A key gets one salt per half of the average shuffle partition size, so all keys together
    need at most four salts per partition, and a table without skew needs none. One pass over
    the key columns finds up to 10,000 candidates per set, and a second counts them exactly.
    """
    num_partitions = num_partitions or shuffle_partitions(facts.sparkSession)
    support = max(0.5 / num_partitions, _MIN_SUPPORT)
    hash_cols = [f"key{index}" for index in range(len(key_sets))]
    hashes_df = facts.selectExpr(*map(_key_hash_sql, key_sets)).toDF(*hash_cols)
    candidates = hashes_df.freqItems(hash_cols, support).first()
    struct_exprs = [
        f"named_struct('key_set', {index}, 'key', if({_in_hashes_sql(name, values)}, {name}, NULL))"
        for index, (name, values) in enumerate(zip(hash_cols, candidates))
    ]
    counts = hashes_df.selectExpr(f"inline(array({', '.join(struct_exprs)}))").groupBy(
        "key_set", "key"
    )
    counts = counts.count().collect()
    total_rows = sum(row_count for key_set, _, row_count in counts if key_set == 0)
    rows_per_salt = max(total_rows * support, _MIN_SALT_ROWS)
    salts: list[dict[int, int]] = [{} for _ in key_sets]
    for key_set, key_hash, row_count in counts:
        if key_hash is not None and row_count > rows_per_salt:
            salts[key_set][key_hash] = math.ceil(row_count / rows_per_salt)
    return salts


def _add_salt_columns(
    facts: DataFrame,
    table: DataFrame,
    keys: Mapping[str, str],
    salts: Mapping[int, int],
) -> tuple[DataFrame, DataFrame]:
    """Add `_salt` to `facts` and replicate `table` rows once per salt, numbered by `_copy`.

    Keys that are not hot only use salt 0. The salt is derived from the input partition ID, so
    it is stable across task retries and can spread identical rows over multiple partitions.
    """
    hot_hashes = sorted(salts, key=salts.get, reverse=True)
    salt_map_sql = f"map({', '.join(f'{key}L, {salts[key]}' for key in hot_hashes)})"

    def salt_count_sql(columns: Iterable[str]) -> str:
        hash_sql = _key_hash_sql(columns)
        return (
            f"if({_in_hashes_sql(hash_sql, hot_hashes)}, {salt_map_sql}[{hash_sql}], 1)"
        )

    return (
        facts.selectExpr(
            "*", f"spark_partition_id() % {salt_count_sql(keys)} AS _salt"
        ),
        table.selectExpr(
            "*", f"explode(sequence(0, {salt_count_sql(keys.values())} - 1)) AS _copy"
        ),
    )


def _may_be_skewed(probe: DataFrame, table: DataFrame) -> bool:
    return not (probe.isStreaming or has_small_inputs(probe) or fits_broadcast(table))


def _join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salts: Mapping[int, int],
    how: str = "left",
    match_nulls: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    fact_dtypes = dict(facts.dtypes)
    aliases = {key: f"_key{index}" for index, key in enumerate(keys)}
    table = table.selectExpr(
        *[
            f"try_cast({quote(key)} AS {fact_dtypes[key]}) AS {alias}"
            for key, alias in aliases.items()
        ],
        *[quote(column) for column in table.columns if column not in keys],
    )
    equality_op = "<=>" if match_nulls else "="
    conditions = [
        f"{quote(key)} {equality_op} {alias}" for key, alias in aliases.items()
    ]
    if salts:
        facts, table = _add_salt_columns(facts, table, aliases, salts)
        conditions.append("_salt = _copy")
    if tasks:
        facts = facts.repartition(
            tasks, *map(quote, keys), *(["_salt"] if salts else [])
        )
    joined_df = facts.join(table, F.expr(" AND ".join(conditions)), how)
    return joined_df.drop(*aliases.values(), "_salt", "_copy")


def lookup(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to a `table` that has one row per key; `how` is "left" or "inner".

    Spark broadcasts `table` if it fits the broadcast threshold. Otherwise both sides are
    shuffled: hot keys, including null, are salted in proportion to their row counts, and their
    lookup rows are replicated per salt. Hot keys are detected in `probe`, which defaults to
    `facts`; a stream needs a static probe, such as the rows received so far. Filter `facts`
    before the join, because salting blocks predicate pushdown.
    """
    probe = facts if probe is None else probe
    salts = (
        compute_hot_key_salts(probe, [keys])[0] if _may_be_skewed(probe, table) else {}
    )
    return _join(facts, table, keys, salts, how, match_nulls)


class ShufflePlan(NamedTuple):
    """Salt counts for each shuffled join key (`salts`) and the partition count (`tasks`)."""

    salts: dict[str, dict[int, int]]
    tasks: int | None

    def is_hot(self, key: str) -> str:
        """Return a SQL predicate that is true when a row's `key` value is a salted hot key."""
        return _in_hashes_sql(_key_hash_sql([key]), self.salts[key])


def plan_shuffles(
    facts: DataFrame, dimensions: Sequence[tuple[DataFrame, str]], sized: bool = False
) -> ShufflePlan:
    """Find the (dimension, key) joins that need a shuffle and count all their hot keys together.

    A dimension much smaller than the fact table is broadcast if it fits in memory. If `sized` is
    set and the data is too large for one task, choose a task count that avoids sort spills.
    """
    shuffle_keys = [
        key
        for dimension, key in dimensions
        if _may_be_skewed(facts, dimension) and not should_broadcast(dimension, facts)
    ]
    if not shuffle_keys:
        return ShufflePlan({}, None)
    num_columns = len(facts.columns) + sum(
        len(dimension.columns) - 1 for dimension, _ in dimensions
    )
    required_tasks = (
        math.ceil(facts.count() * num_columns / _TASK_CELLS) if sized else 0
    )
    spark = facts.sparkSession
    default_tasks = min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    tasks = max(required_tasks, default_tasks) if required_tasks > 1 else None
    return ShufflePlan(
        dict(
            zip(
                shuffle_keys,
                compute_hot_key_salts(facts, [[key] for key in shuffle_keys], tasks),
            )
        ),
        tasks,
    )


def join_dimensions(
    facts: DataFrame,
    dimensions: Sequence[tuple[DataFrame, str]],
    probe: DataFrame | None = None,
    shuffle_plan: ShufflePlan | None = None,
) -> DataFrame:
    """Left-join each (dimension, key) using `shuffle_plan`, or a plan computed from `probe`."""
    probe = facts if probe is None else probe
    salts, tasks = shuffle_plan or plan_shuffles(probe, dimensions)
    for dimension, key in dimensions:
        if key in salts:
            facts = _join(facts, dimension, [key], salts[key], tasks=tasks)
        else:
            table = (
                F.broadcast(dimension)
                if _may_be_skewed(probe, dimension)
                else dimension
            )
            facts = _join(facts, table, [key], {})
    return facts


def prefilter_by_key(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Filter `df` with a Bloom filter of the `key` values in `wanted`, without shuffling `df`.

    Use before an exact join of wide rows. The key must have the same type in both tables. False
    positives are possible, and the filter size is capped, so they rise past about ten million keys.
    """
    keys_df = wanted.select(quote(key)).dropna()
    hash_sql = _key_hash_sql([key])
    num_words = min(1 << (keys_df.count() // _KEYS_PER_WORD).bit_length(), _MOST_WORDS)
    word_index = F.expr(f"shiftright({hash_sql}, 18) & {num_words - 1}")
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({mask_sql}) AS _bits")
    )
    all_bits_set = F.expr(f"(({mask_sql}) & ~_bits) = 0")
    return df.join(
        F.broadcast(bloom_df),
        (word_index == F.col("_word")) & all_bits_set,
        "left_semi",
    )


def attach_features(
    entities: DataFrame, feature_dfs: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left-join per-entity feature tables. Unmatched entities get null features."""
    joined_df = reduce(
        lambda left, right: left.join(right, list(keys), "left"), feature_dfs, entities
    )
    feature_cols = [
        column for column in joined_df.columns if column not in entities.columns
    ]
    return joined_df.selectExpr(*map(quote, entities.columns + feature_cols))


def union_tables(tables: Sequence[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union tables by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), tables)


def combine_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union `train` and `test` with a leading `split` column, filling missing columns with null."""
    return union_tables(
        [
            train.selectExpr("'train' AS split", "*"),
            test.selectExpr("'test' AS split", "*"),
        ],
        fill_missing=True,
    )


def separate_splits(
    df: DataFrame, targets: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split `combine_splits` output into train and test sets, dropping `targets` from test."""
    train, test = (
        df.filter(f"split = '{name}'").drop("split") for name in ("train", "test")
    )
    return train, test.drop(*targets)


def merge_prefer_first(first: DataFrame, second: DataFrame, key: str) -> DataFrame:
    """Upsert `first` into `second` on `key`, keeping only the columns of `second`."""
    return first.select(*second.columns).unionByName(
        second.join(first, key, "left_anti")
    )


def with_pseudo_labels(
    train: DataFrame, test: DataFrame, labels: DataFrame, key: str
) -> DataFrame:
    """Append the `test` rows and their predicted `labels` to `train`, flagged by `is_pseudo`.

    Test rows without a prediction are kept with a null label.
    """
    pseudo_df = attach_features(test, [labels], [key]).selectExpr(
        "true AS is_pseudo", "*"
    )
    return (
        train.withColumn("is_pseudo", F.lit(False))
        .select(*pseudo_df.columns)
        .unionByName(pseudo_df)
    )
