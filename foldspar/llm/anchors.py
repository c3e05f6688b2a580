"""Exact searches for candidate match positions in an array of word hashes.

Each search returns at least one position within every true match, and may return false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from foldspar.llm.arrays import mix_hash, segment_ids, concat_ranges

_FILTER_BITS = 20
_MIN_RARE_WORDS = 4


def _hash_ngrams(words: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of `size` words."""
    keys = words
    for shift in range(1, size):
        keys = mix_hash(keys[:-1]) ^ words[shift:]
    return keys


class NgramMatcher:
    """Finds n-grams of `size` words that a text shares with any of the patterns."""

    def __init__(self, patterns: Sequence[np.ndarray], labels: np.ndarray, size: int):
        pattern_ngrams = [
            np.unique(_hash_ngrams(pattern, size)) for pattern in patterns
        ]
        keys = np.concatenate(pattern_ngrams)
        order = np.argsort(keys)
        self.size, self.keys = size, keys[order]
        self.labels = labels[
            segment_ids(np.array([len(ngrams) for ngrams in pattern_ngrams]))
        ][order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[keys >> 64 - _FILTER_BITS] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern label and start position of each occurrence, in text order."""
        keys = _hash_ngrams(words, self.size)
        positions = np.flatnonzero(
            self.filter.take((keys >> 64 - _FILTER_BITS).view(np.int64))
        )
        key_starts = self.keys.searchsorted(keys[positions])
        counts = self.keys.searchsorted(keys[positions], "right") - key_starts
        return self.labels[concat_ranges(key_starts, counts)], np.repeat(
            positions, counts
        )


class RareWordMatcher:
    """Finds windows of a pattern's width that may contain a `min_overlap` fraction of its words.

    Uses prefix filtering: a window missing at most `m` of the words contains `k` of any `m + k`.
    Patterns must list their rarest words first; these are indexed as they seldom co-occur by chance.
    """

    def __init__(
        self,
        patterns: Sequence[np.ndarray],
        labels: np.ndarray,
        widths: np.ndarray,
        min_overlap: float,
    ):
        sizes = np.array([len(pattern) for pattern in patterns])
        min_shared = np.clip((min_overlap * sizes).astype(np.int64), 1, sizes)
        self.labels, self.widths = labels, widths
        self.needed = np.minimum(min_shared, np.maximum(sizes // 6, _MIN_RARE_WORDS))
        prefixes = [
            pattern[:count]
            for pattern, count in zip(patterns, sizes - min_shared + self.needed)
        ]
        self.words = NgramMatcher(prefixes, np.arange(len(patterns)), 1)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern label and start position of each rare-word co-occurrence."""
        pattern_ids, positions = self.words.find(words)
        pattern_ids, positions = np.divmod(
            np.sort(pattern_ids << 32 | positions), 1 << 32
        )
        last_hits = np.arange(len(positions)) + self.needed[pattern_ids] - 1
        same_pattern = (last_hits < len(positions)) & (
            pattern_ids.take(last_hits, mode="clip") == pattern_ids
        )
        in_window = same_pattern & (
            positions.take(last_hits, mode="clip") - positions
            < self.widths[pattern_ids]
        )
        return self.labels[pattern_ids[in_window]], positions[in_window]
