"""Exact substring deduplication: remove long byte strings that occur earlier in the corpus.

A window is the first `length` bytes of a suffix. Its anchor (minimizer) is the minimum hash of its
short substrings, so equal windows have equal anchors, and adjacent windows usually share one. The
suffix array is therefore built in buckets keyed by anchor, from runs of consecutive windows:

1. Shuffle the runs' anchors without their content. A run that is the only one in its bucket
   contains no duplicates.
2. Attach content to the remaining runs. Deduplicate identical runs, keeping the earliest, and
   split any bucket that is too large for one task by the hash of each full window.
3. Sort each bucket with a deep-shallow suffix sort. A window equal to its predecessor is a repeat.

Hashes are only used for bucketing. Window equality is always checked by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldspar.llm.arrays import (
    ODD_MULTIPLIER,
    binary_array,
    sizes_to_offsets,
    uint64_windows,
    hash_ranges,
    mix_hash,
    segment_ids,
    iter_chunk_slices,
    concat_ranges,
    get_byte_buffers,
)
from foldspar.llm.expressions import DOC_KEY_COLUMNS, build_doc_key, let
from foldspar.llm.suffix_sort import sort_suffixes
from foldspar.llm.tasks import Batches, map_batches, stored, iter_text_slices
from foldspar.operators.joins import lookup
from foldspar.runtime import shuffle_partitions

_SCAN_BYTES = 1 << 15
_SLICE_BYTES = 8 << 20
_WINDOW_BATCH_SIZE = 1 << 19
_SINGLE_WINDOW_BATCH_SIZE = 1 << 15
_LOW_32_MASK = np.uint64((1 << 32) - 1)

# A run is packed into one integer: start offset in the high bits, window count in these low bits.
_COUNT_BITS = 16
_COUNT_MASK = (1 << _COUNT_BITS) - 1
_MERGED_WINDOWS = 256
_POSITION_COLUMNS = [*DOC_KEY_COLUMNS, "run"]
_POSITION_DDL = ", ".join(f"{name} bigint" for name in _POSITION_COLUMNS)


def _find_minimizers(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each short substring and the offset of each window's minimizer."""
    hashes = mix_hash(uint64_windows(data)[:-7])
    width = 8
    while 6 * width <= length:
        hashes = hashes[:-width] * (ODD_MULTIPLIER + 2 * width) + hashes[width:]
        width = 2 * width
    minima = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, length - width + 1 - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return hashes, minima & _LOW_32_MASK


def _scan_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (document index, run, anchor) arrays for runs of windows that share an anchor."""
    for base in range(0, len(data) - length + 1, _SCAN_BYTES):
        hashes, min_positions = _find_minimizers(
            data[base : base + _SCAN_BYTES + length - 1], length
        )
        is_run_start = np.append(True, min_positions[1:] != min_positions[:-1])
        boundaries = np.concatenate([offsets, offsets - length + 1]) - base
        is_run_start[
            boundaries[(boundaries >= 0) & (boundaries < len(is_run_start))]
        ] = True
        starts = np.flatnonzero(is_run_start)
        doc_indices = offsets.searchsorted(starts + base, "right") - 1
        in_bounds = starts + base + length <= offsets[doc_indices + 1]
        counts, anchors = (
            np.diff(starts, append=len(is_run_start))[in_bounds],
            hashes[min_positions[starts[in_bounds]]],
        )
        doc_indices, starts = (
            doc_indices[in_bounds],
            (starts + base - offsets[doc_indices])[in_bounds],
        )
        if not len(doc_indices):
            continue
        # Periodic text produces consecutive runs with the same anchor. Merge them, and emit the
        # merged run twice because it may contain duplicates of its own windows.
        keys = anchors, doc_indices, starts // _MERGED_WINDOWS
        group_starts = np.flatnonzero(
            np.append(True, np.any([k[1:] != k[:-1] for k in keys], axis=0))
        )
        runs = starts[group_starts] << _COUNT_BITS | np.add.reduceat(
            counts, group_starts
        )
        emit_counts = np.minimum(np.diff(group_starts, append=len(doc_indices)), 2)
        yield tuple(
            np.repeat(values, emit_counts)
            for values in (doc_indices[group_starts], runs, anchors[group_starts])
        )


def _emit_anchor_runs(batches: Batches, length: int) -> Iterator[list]:
    """Yield every run with its anchor and `salt`.

    Two runs per anchor and slice are enough to show the anchor is shared, so any additional runs
    are salted to limit skew.
    """
    for rows, texts in iter_text_slices(batches, _SLICE_BYTES):
        run_chunks = [
            (chunk.start + doc_indices, runs, anchors)
            for chunk in iter_chunk_slices(get_byte_buffers(texts)[1], _SCAN_BYTES)
            for doc_indices, runs, anchors in _scan_anchor_runs(
                *get_byte_buffers(texts[chunk]), length
            )
        ]
        if run_chunks:
            doc_indices, runs, anchors = map(np.concatenate, zip(*run_chunks))
            order = np.argsort(anchors, kind="stable")
            salted_indices = order[2:][anchors[order[2:]] == anchors[order[:-2]]]
            salts = np.zeros(len(runs), np.int64)
            salts[salted_indices] = 1 + salted_indices
            yield [
                *(rows[name].take(doc_indices) for name in DOC_KEY_COLUMNS),
                runs,
                anchors.view(np.int64),
                salts,
            ]


def _find_shared_runs(texts: DataFrame, length: int, bucket_limit: int) -> DataFrame:
    """Collect each document's `runs` with a shared anchor. `crowded` flags oversized buckets."""
    ddl = f"{_POSITION_DDL}, bucket bigint, salt bigint"
    runs = map_batches(texts, partial(_emit_anchor_runs, length=length), ddl)
    counted_runs = runs.withColumn(
        "sharers", F.count("*").over(Window.partitionBy("bucket", "salt"))
    )
    shared_runs = stored(
        counted_runs.filter("sharers > 1 OR salt > 0").select(
            *_POSITION_COLUMNS, "bucket"
        )
    )
    runs_per_partition = shared_runs.count() // shuffle_partitions(texts.sparkSession)
    skew_threshold = min(bucket_limit, max(runs_per_partition, bucket_limit // 16))
    skew_flags = shared_runs.groupBy("bucket").agg(
        (F.count("*") > skew_threshold).alias("crowded")
    )
    flagged_runs = lookup(shared_runs, stored(skew_flags.filter("crowded")), ["bucket"])
    run = F.struct("run", "bucket", F.isnotnull("crowded").alias("crowded"))
    return (
        flagged_runs.repartition(*DOC_KEY_COLUMNS)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.collect_set(run).alias("runs"))
    )


def _replace(rows: pa.RecordBatch, **columns) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(rows.schema.names, rows.columns)) | columns)


def _with_content(
    rows: pa.RecordBatch, data: np.ndarray, starts: np.ndarray, length: int
) -> pa.RecordBatch:
    sizes = (rows["run"].to_numpy() & _COUNT_MASK) + length - 1
    return _replace(
        rows, content=binary_array(data.take(concat_ranges(starts, sizes)), sizes)
    )


def _deduplicate_runs(rows: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split runs by content into first occurrences and exact duplicates.

    Duplicates get null content and a new bucket that distributes them evenly across partitions.
    """
    codes = rows["content"].dictionary_encode().indices.fill_null(-1).to_numpy()
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    duplicates = rows.filter(~is_first)
    balanced_buckets = pc.bit_wise_xor(duplicates["_rank"], duplicates["_version"])
    null_content = pa.nulls(len(duplicates), pa.binary())
    return rows.filter(is_first), _replace(
        duplicates, bucket=balanced_buckets, content=null_content
    )


def _explode_windows(rows: pa.RecordBatch, length: int) -> Batches:
    """Explode runs into one row per window, bucketed by the hash of the full window."""
    data, offsets = get_byte_buffers(rows["content"])
    runs = rows["run"].to_numpy()
    for chunk in iter_chunk_slices(
        sizes_to_offsets(runs & _COUNT_MASK), _SINGLE_WINDOW_BATCH_SIZE
    ):
        counts = runs[chunk] & _COUNT_MASK
        starts = concat_ranges(offsets[chunk], counts)
        windows = _replace(
            rows[chunk].take(segment_ids(counts)),
            run=concat_ranges(runs[chunk] >> _COUNT_BITS, counts) << _COUNT_BITS | 1,
            bucket=hash_ranges(data, starts, np.full(len(starts), length)).view(
                np.int64
            ),
        )
        yield from _deduplicate_runs(_with_content(windows, data, starts, length))


def _extract_run_content(batches: Batches, length: int) -> Iterator[list]:
    """Extract each run's bytes from its text, deduplicate runs and split oversized buckets."""
    for batch in batches:
        data, offsets = get_byte_buffers(batch["text"])
        doc_indices = pc.list_parent_indices(batch["runs"])
        runs = pa.RecordBatch.from_struct_array(batch["runs"].flatten())
        runs = _replace(
            runs,
            text=doc_indices,
            **{name: batch[name].take(doc_indices) for name in DOC_KEY_COLUMNS},
        )
        runs = runs.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
        for chunk in iter_chunk_slices(
            sizes_to_offsets(runs["run"].to_numpy() & _COUNT_MASK), _WINDOW_BATCH_SIZE
        ):
            rows = runs[chunk]
            starts = offsets[rows["text"].to_numpy()] + (
                rows["run"].to_numpy() >> _COUNT_BITS
            )
            rows, duplicates = _deduplicate_runs(
                _with_content(rows, data, starts, length)
            )
            window_batches = _explode_windows(rows.filter(rows["crowded"]), length)
            for result in (
                duplicates,
                rows.filter(pc.invert(rows["crowded"])),
                *window_batches,
            ):
                yield result.select([*_POSITION_COLUMNS, "bucket", "content"]).columns


def _find_repeats_in_buckets(rows: pa.RecordBatch, length: int) -> list:
    """Return the runs of windows that duplicate an earlier window.

    `rows` must hold complete buckets, each in corpus order.
    """
    data, offsets = get_byte_buffers(rows["content"])
    runs = rows["run"].to_numpy()
    bucket_starts = np.unique(rows["bucket"].to_numpy(), return_index=True)[1]
    bucket_sizes = np.add.reduceat(runs & _COUNT_MASK, bucket_starts)
    suffixes, repeats = sort_suffixes(
        data, concat_ranges(offsets[:-1], runs & _COUNT_MASK), bucket_sizes, length
    )
    repeat_offsets = np.sort(suffixes[repeats])
    group_starts = np.flatnonzero(np.diff(repeat_offsets, prepend=-2) > 1)
    row_indices = offsets.searchsorted(repeat_offsets[group_starts], "right") - 1
    starts = (
        (runs[row_indices] >> _COUNT_BITS)
        + repeat_offsets[group_starts]
        - offsets[row_indices]
    )
    merged_runs = starts << _COUNT_BITS | np.diff(
        group_starts, append=len(repeat_offsets)
    )
    return [*(rows[name].take(row_indices) for name in DOC_KEY_COLUMNS), merged_runs]


def _find_repeated_runs(batches: Batches, length: int) -> Iterator[list]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows, duplicates = _deduplicate_runs(pa.concat_batches([*pending, batch]))
        last_bucket_start = int(
            rows["bucket"].to_numpy().searchsorted(batch["bucket"][-1].as_py())
        )
        yield duplicates.select(_POSITION_COLUMNS).columns
        yield _find_repeats_in_buckets(rows[:last_bucket_start], length)
        pending = [rows[last_bucket_start:]]
    for rows in pending:
        yield _find_repeats_in_buckets(rows, length)


def _merge_runs_into_spans(runs: Column, length: int) -> Column:
    """Merge sorted, disjoint runs of windows into maximal byte spans."""

    def run_start(run: Column) -> Column:
        return F.shiftright(run, _COUNT_BITS).cast("int")

    def run_end(run: Column) -> Column:
        return run_start(run) + run.bitwiseAND(_COUNT_MASK).cast("int") + length - 1

    def has_gap_after(index: Column) -> Column:
        return F.coalesce(
            run_end(F.get(runs, index)) < run_start(F.get(runs, index + 1)), F.lit(True)
        )

    return F.zip_with(
        F.filter(runs, lambda _, index: has_gap_after(index - 1)),
        F.filter(runs, lambda _, index: has_gap_after(index)),
        lambda first, last: F.struct(
            run_start(first).alias("start"), run_end(last).alias("end")
        ),
    )


_REMOVE_SPANS_SQL = """binary(array_join(zip_with(
    array_prepend(spans.end, 0), array_append(spans.start, length(text)),
    (start, end) -> string(substring(text, start + 1, end - start))), ''))"""


def remove_repeats(
    docs: DataFrame, length: int = 100, bucket_limit: int = 1 << 15
) -> DataFrame:
    """Remove every byte covered by a `length`-byte window that also occurs earlier in the corpus.

    Earlier means a smaller doc_id, or the same document and a smaller offset. Matches may overlap
    but never cross documents. Returns per row: doc_id, n_bytes, the removed `spans` of UTF-8 bytes
    (start, exclusive end) and the `kept` bytes, which may begin or end inside a character. No task
    sorts a bucket of more than `bucket_limit` runs.

    Null text is treated as empty, and null ids sort last. Rows that share an id are ordered by text
    hash. Identical rows are treated as one document and get the same result. Empty input returns
    no rows.
    """
    if not 8 <= length <= _COUNT_MASK - _MERGED_WINDOWS:
        raise ValueError(
            f"The length must be from 8 to {_COUNT_MASK - _MERGED_WINDOWS} bytes."
        )
    text_bytes = F.expr("binary(coalesce(text, ''))").alias("text")
    texts = docs.select(*build_doc_key("text"), "doc_id", text_bytes)
    shared_runs = _find_shared_runs(texts, length, bucket_limit)

    # Repartition once so that both joins reuse the same shuffle of the texts.
    partitioned_texts = texts.repartition(*DOC_KEY_COLUMNS)
    candidate_docs = partitioned_texts.join(
        shared_runs, DOC_KEY_COLUMNS
    ).dropDuplicates(DOC_KEY_COLUMNS)
    ddl = f"{_POSITION_DDL}, bucket bigint, content binary"
    bucketed_runs = map_batches(
        candidate_docs, partial(_extract_run_content, length=length), ddl
    ).repartition("bucket")
    sorted_runs = bucketed_runs.sortWithinPartitions("bucket", *_POSITION_COLUMNS)
    repeated_runs = map_batches(
        sorted_runs, partial(_find_repeated_runs, length=length), _POSITION_DDL
    )
    spans = let(
        F.sort_array(F.collect_list("run")),
        lambda runs: _merge_runs_into_spans(runs, length),
    )
    spans_by_doc = (
        repeated_runs.repartition(*DOC_KEY_COLUMNS)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(spans.alias("spans"))
    )
    return (
        partitioned_texts.join(spans_by_doc, DOC_KEY_COLUMNS, "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
        .selectExpr(
            "doc_id",
            "bigint(length(text)) AS n_bytes",
            "spans",
            f"{_REMOVE_SPANS_SQL} AS kept",
        )
    )
