"""Bit-sliced Hamming distance search that compares one fingerprint with 64 others at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from foldspar.llm.arrays import (
    sizes_to_offsets,
    segment_ids,
    iter_chunk_slices,
    concat_ranges,
)

_LANES = 64
_LOW_LANE_MASKS = np.array([(1 << count) - 1 for count in range(_LANES + 1)], np.uint64)
_ALL_LANES_MASK = _LOW_LANE_MASKS[-1]
_PLANES_PER_CHECK = 8
_BLOCK_BATCH_SIZE = 1 << 14


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, _LANES)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes.

    Bit `j` of `planes[p, block]` is bit `p` of fingerprint `64 * block + j`.
    """
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % _LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def _match_lanes(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the selected lanes of its block and return (query, lane) matches.

    The distance counters are also bit planes, initialised to overflow at `radius + 1`.
    """
    width = max(radius.bit_length(), 1)
    bias = (1 << width) - 1 - radius
    counters = [
        np.full(len(blocks), _ALL_LANES_MASK * (bias >> bit & 1))
        for bit in range(width)
    ]
    rejected, active = ~lane_masks, np.arange(len(blocks))
    for first_plane in range(0, _LANES, _PLANES_PER_CHECK):
        for plane in range(first_plane, first_plane + _PLANES_PER_CHECK, 2):
            diff_a, diff_b = (
                planes[p].take(blocks) ^ -(queries >> p & 1) for p in (plane, plane + 1)
            )
            # Add two planes with a carry-save adder; only the carry propagates to higher bits.
            half_sum = diff_a ^ diff_b
            counters[0], carry = (
                counters[0] ^ half_sum,
                diff_a & diff_b | counters[0] & half_sum,
            )
            for bit in range(1, width):
                counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
            rejected |= carry
        candidates = np.flatnonzero(rejected != _ALL_LANES_MASK)
        active, queries, blocks, rejected, *counters = (
            values.take(candidates)
            for values in (active, queries, blocks, rejected, *counters)
        )
    matched, lane = np.nonzero(_unpack_bits(~rejected))
    return active[matched], lane


def find_hamming_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs `(i, j)` within Hamming distance `radius`, in bounded batches.

    Only pairs with `starts[i] <= j < stops[i]` are considered.
    """
    planes = to_bit_planes(fingerprints)
    first_blocks = starts // _LANES
    counts = np.where(starts < stops, -(-stops // _LANES) - first_blocks, 0)
    for batch in iter_chunk_slices(sizes_to_offsets(counts), _BLOCK_BATCH_SIZE):
        rows, blocks = batch.start + segment_ids(counts[batch]), concat_ranges(
            first_blocks[batch], counts[batch]
        )
        low, high = (
            np.clip(bound[rows] - blocks * _LANES, 0, _LANES)
            for bound in (starts, stops)
        )
        lane_masks = _LOW_LANE_MASKS[high] & ~_LOW_LANE_MASKS[low]
        matched, lane = _match_lanes(
            planes, fingerprints[rows], blocks, lane_masks, radius
        )
        yield rows[matched], blocks[matched] * _LANES + lane
