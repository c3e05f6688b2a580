"""Pack documents into training sequences using large-item matching, then best-fit decreasing.

Chunks of equal length are interchangeable, so packing is planned on the length histogram, whose
size is bounded by the capacity. The plan matches a sequential pass over all chunks and wastes no
space at partition boundaries. Spark numbers the chunks and joins them to the plan.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldspar.llm.arrays import sizes_to_offsets, segment_ids, concat_ranges
from foldspar.llm.tasks import Batches, map_batches, stored, iter_text_slices
from foldspar.llm.tokens import (
    SLICE_BYTES,
    SharedTokenizer,
    compute_checksums,
    to_id_lists,
)
from foldspar.operators.ordering import with_position
from foldspar.runtime import collect_bounded, small_table


class Placement(NamedTuple):
    """An assignment of `pieces` equal-length chunks, from index `first`, `per_sequence` at a time."""

    length: int
    first: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    size: int


class PackingPlan:
    """A bin-packing plan that assigns chunks to sequences, given a histogram of chunk lengths.

    Chunks are numbered from 0 by ascending length. Each length opens or splits only a few runs of
    sequences, so the number of `placements` depends on the capacity and not on the corpus size.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        if not all(
            length is not None and 0 < length <= capacity for length in histogram
        ):
            raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
        lengths = sorted(histogram)
        self.capacity = capacity
        self.placements: list[Placement] = []
        self.sequences = 0
        self._left = Counter(histogram)
        self._stop = dict(
            zip(lengths, accumulate(histogram[length] for length in lengths))
        )
        self._by_room: list[_SequenceRun] = []
        n_small = bisect_right(lengths, capacity // 3)
        self._match(lengths[n_small:])
        for length in reversed(lengths[:n_small]):
            self._best_fit(length)

    def _open(self, size: int) -> _SequenceRun:
        self.sequences += size
        return _SequenceRun(self.capacity, self.sequences - size, size)

    def _put(
        self, length: int, run: _SequenceRun, per_sequence: int = 1
    ) -> _SequenceRun:
        first = self._stop[length] - self._left[length]
        n_chunks = run.size * per_sequence
        offset = self.capacity - run.room
        self.placements.append(
            Placement(length, first, n_chunks, run.first, per_sequence, offset)
        )
        self._left[length] -= n_chunks
        return run._replace(room=run.room - length * per_sequence)

    def _match(self, lengths: list[int]) -> None:
        """Greedily pair the longest large chunk with the longest other chunk that fits."""
        while lengths:
            longest = lengths[-1]
            n_candidates = len(lengths) - (self._left[longest] == 1)
            n_fitting = bisect_right(lengths, self.capacity - longest, hi=n_candidates)
            group = [longest, lengths[n_fitting - 1]] if n_fitting else [longest]
            run = self._open(
                min(self._left[size] // group.count(size) for size in group)
            )
            for length in group:
                run = self._put(length, run)
                if not self._left[length]:
                    del lengths[bisect_left(lengths, length)]
            insort(self._by_room, run)

    def _best_fit(self, length: int) -> None:
        """Assign each chunk to the fullest sequence that can hold it, or open a new sequence."""
        while remaining := self._left[length]:
            best_idx = bisect_left(self._by_room, (length,))
            if best_idx < len(self._by_room):
                run = self._by_room.pop(best_idx)
            else:
                run = self._open(-(-remaining // (self.capacity // length)))
            # After receiving a chunk, a sequence remains the best fit as long as another one fits.
            per_sequence = min(run.room // length, remaining)
            n_used = min(run.size, remaining // per_sequence)
            insort(
                self._by_room,
                self._put(length, run._replace(size=n_used), per_sequence),
            )
            if n_used < run.size:
                insort(
                    self._by_room,
                    _SequenceRun(run.room, run.first + n_used, run.size - n_used),
                )


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into chunks of up to `capacity` tokens.

    Returns doc_id, piece (zero-based), start, length, ids_crc32 and, if `with_ids` is set, ids.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)

    def chunk_batches(batches: Batches) -> Iterator[list]:
        for rows, texts in iter_text_slices(batches, SLICE_BYTES):
            ids, bounds = tokenizer.encode(texts, end_id)
            token_counts = np.diff(bounds)
            chunk_counts = -(-token_counts // capacity)
            row_idx = segment_ids(chunk_counts)
            chunk_idx = concat_ranges(0, chunk_counts)
            lengths = np.minimum(token_counts[row_idx] - chunk_idx * capacity, capacity)
            bounds = sizes_to_offsets(lengths)
            metadata = [
                rows["doc_id"].take(row_idx),
                chunk_idx,
                chunk_idx * capacity,
                lengths,
            ]
            yield [
                *metadata,
                compute_checksums(ids, bounds),
                *([to_id_lists(ids, bounds)] if with_ids else []),
            ]

    ddl = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text")
    return map_batches(
        texts, chunk_batches, ddl + (", ids array<int>" if with_ids else "")
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Assign each row of `tokenize_and_chunk` a `sequence_id` and an `offset` in that sequence.

    Chunks longer than a third of the capacity are paired greedily, at most two per sequence. The
    rest are packed by best-fit decreasing. Sequences are numbered from 0 and have no gaps.

    Null or empty text produces one chunk containing `end_id`. Every row is packed, including rows
    with null or duplicate ids. Chunks of equal length are placed in order of doc_id and piece.
    Empty input returns no rows.
    """
    chunks = stored(
        tokenize_and_chunk(docs, tokenizer_path, capacity, end_id, with_ids)
    )
    histogram = dict(
        collect_bounded(chunks.groupBy("length").count(), "lengths", capacity)
    )
    ddl = ", ".join(f"{name} bigint" for name in Placement._fields)
    plan = small_table(
        docs.sparkSession, PackingPlan(histogram, capacity).placements, ddl
    )
    numbered, _ = with_position(chunks, ["length", "doc_id", "piece", "ids_crc32"])
    joined = numbered.join(F.broadcast(plan), "length")
    return joined.filter("position >= first AND position < first + pieces").selectExpr(
        *chunks.columns,
        "first_sequence + (position - first) DIV per_sequence AS sequence_id",
        "first_offset + (position - first) % per_sequence * length AS offset",
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Aggregate chunks packed using `with_ids` into one row of `ids` and `doc_ids` per sequence."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = chunks.groupBy("sequence_id").agg(parts)
    return sequences.selectExpr(
        "sequence_id", "flatten(parts.ids) AS ids", "parts.doc_id AS doc_ids"
    )
