"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorised across buckets.

Multikey quicksort orders suffixes by their leading bytes. Groups still tied at that depth are
inserted into blind tries, which inspect only the bits where their members differ. Both phases
process all groups together, so that every step is a single NumPy operation.
"""

from __future__ import annotations

import numpy as np

from foldspar.llm.arrays import (
    sizes_to_offsets,
    uint64_windows,
    segment_ids,
    concat_ranges,
)

_POWERS = np.uint64(1) << np.arange(64, dtype=np.uint64)


def _multikey_quicksort(
    chunks: np.ndarray, suffixes: np.ndarray, sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort each bucket in place to `depth` bytes; return the tied groups' starts and sizes."""
    rng = np.random.default_rng(0)
    groups = np.stack([sizes_to_offsets(sizes)[:-1], sizes, np.zeros_like(sizes)])
    tied_groups = [groups[:2, :0]]
    while (groups := groups[:, groups[1] > 1]).size:
        tied_groups.append(groups[:2, groups[2] >= depth])
        starts, sizes, depths = groups[:, groups[2] < depth]
        offsets = sizes_to_offsets(sizes)[:-1]
        members = suffixes.take(concat_ranges(starts, sizes))
        keys = chunks.take(members + np.repeat(depths, sizes))
        pivots = np.repeat(keys[offsets + rng.integers(sizes)], sizes)
        partitions = []
        for mask, depth_step in (
            (keys < pivots, 0),
            (keys == pivots, 8),
            (keys > pivots, 0),
        ):
            counts = np.add.reduceat(mask, offsets, dtype=np.int64)
            suffixes[concat_ranges(starts, counts)] = members.compress(mask)
            partitions.append([starts, counts, depths + depth_step])
            starts = starts + counts
        groups = np.concatenate(partitions, axis=1)
    starts, sizes = np.concatenate(tied_groups, axis=1)
    return starts, sizes


class _BlindTries:
    """One binary Patricia trie per group of suffixes with a common prefix of `depth` bytes.

    `links` stores the roots, followed by pairs of children. A link to an internal node is the index
    of its child pair, and `tests` stores the node's branching bit at that index. A link to a leaf
    is the bitwise complement of the member's index.
    """

    def __init__(
        self,
        chunks: np.ndarray,
        suffixes: np.ndarray,
        sizes: np.ndarray,
        depth: int,
        length: int,
    ):
        self.chunks = chunks
        self.suffixes = suffixes
        self.depth = depth
        self.length = length
        self.groups = self.used = len(sizes)
        self.links, self.tests = np.zeros((2, 2 * len(suffixes)), np.int64)
        self.links[: self.groups] = ~sizes_to_offsets(sizes)[:-1]
        self.leaf_of = np.arange(len(suffixes))
        members = np.random.default_rng(0).permutation(len(suffixes))
        slots = segment_ids(sizes)[members]
        while len(members):
            members, slots = self._insert(members, slots)

    def _bit(self, members: np.ndarray, bit_offsets: np.ndarray) -> np.ndarray:
        chunks = self.chunks[self.suffixes[members] + (bit_offsets >> 3)].view(np.int64)
        return chunks >> 63 - (bit_offsets & 7) & 1

    def _descend(
        self, members: np.ndarray, slots: np.ndarray, stop_bits: np.ndarray
    ) -> np.ndarray:
        """Follow each member's bits to a leaf or a node that branches at or after `stop_bits`."""
        slots = slots.copy()
        active = np.arange(len(members))
        while len(active):
            nodes = self.links[slots[active]]
            can_descend = (nodes >= 0) & (self.tests[nodes] < stop_bits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            slots[active] = nodes + self._bit(members[active], self.tests[nodes])
        return slots

    def _first_difference(self, members: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return the first differing bit of each pair, or at least `8 * length` for equal pairs."""
        left = self.suffixes[members]
        right = self.suffixes[others]
        diff_bits = np.full(len(left), 8 * self.length)
        tied = np.flatnonzero(left != right)
        for offset in range(self.depth, self.length, 8):
            xor = self.chunks[left[tied] + offset] ^ self.chunks[right[tied] + offset]
            differs = xor != 0
            diff_bits[tied[differs]] = (
                8 * offset + 64 - _POWERS.searchsorted(xor[differs], "right")
            )
            tied = tied[~differs]
        return diff_bits

    def _insert(
        self, members: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert one member per link; return the remaining members and the slots to resume from."""
        max_bits = np.full(len(members), 8 * self.length)
        leaves = ~self.links[self._descend(members, slots, max_bits)]
        diff_bits = self._first_difference(members, leaves)
        is_new = diff_bits < max_bits
        self.leaf_of[members[~is_new]] = leaves[~is_new]
        members = members[is_new]
        diff_bits = diff_bits[is_new]
        slots = self._descend(members, slots[is_new], diff_bits)
        split_slots, selected = np.unique(slots, return_index=True)
        nodes = self.used + 2 * np.arange(len(split_slots))
        side = self._bit(members[selected], diff_bits[selected])
        self.links[nodes + side] = ~members[selected]
        self.links[nodes + 1 - side] = self.links[split_slots]
        self.links[split_slots], self.tests[nodes] = nodes, diff_bits[selected]
        self.used += 2 * len(split_slots)
        return np.delete(members, selected), np.delete(slots, selected)

    def ranks(self) -> np.ndarray:
        """Return the rank of each member's leaf, in left-to-right order across all tries."""
        frontier = self.links[: self.groups]
        while (is_internal := frontier >= 0).any():
            children = self.links[frontier[is_internal, None] + np.arange(2)]
            frontier = np.repeat(frontier, 1 + is_internal)
            frontier[frontier >= 0] = children.ravel()
        ranks = np.zeros(len(self.suffixes), np.int64)
        ranks[~frontier] = np.arange(len(frontier))
        return ranks[self.leaf_of]


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    bucket_sizes: np.ndarray,
    length: int,
    shallow_depth: int = 32,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of `data` within each bucket of `starts` by their first `length` bytes.

    Every suffix must have at least `length` bytes. Returns the stably sorted suffix array and a
    mask marking entries that equal the previous entry in their bucket.
    """
    chunks = uint64_windows(data, ">").astype(np.uint64)
    suffixes = starts.copy()
    depth = min(shallow_depth, length) // 8 * 8
    tied_starts, tied_sizes = _multikey_quicksort(chunks, suffixes, bucket_sizes, depth)
    tied_indices = concat_ranges(tied_starts, tied_sizes)
    ranks = _BlindTries(
        chunks, suffixes[tied_indices], tied_sizes, depth, length
    ).ranks()
    order = np.argsort(ranks, kind="stable")
    suffixes[tied_indices] = suffixes[tied_indices[order]]
    is_duplicate = np.zeros(len(suffixes), bool)
    is_duplicate[tied_indices[1:]] = np.diff(ranks[order]) == 0
    return suffixes, is_duplicate
