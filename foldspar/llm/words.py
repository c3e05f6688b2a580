"""Vectorized tokenization and hashing of lower-cased words in batches of text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldspar.llm.arrays import hash_ranges, get_byte_buffers, find_true_runs

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])

# Ranges of two-byte UTF-8 prefixes, with the character length in bytes: Latin-1 symbols,
# general punctuation, and CJK punctuation.
_SEPARATOR_RANGES = ((0xC280, 0xC2BF, 2), (0xE280, 0xE281, 3), (0xE380, 0xE380, 3))
# Same format for kana and ideographs. They are written without spaces, so each counts as a word.
_IDEOGRAPH_RANGE = (0xE381, 0xE9BF, 3)


@dataclass(frozen=True)
class Words:
    """Alphanumeric tokens of a batch. Text `i` has the words `bounds[i]` to `bounds[i + 1] - 1`."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, text_starts = get_byte_buffers(pc.utf8_lower(texts))
        in_word = _IS_WORD_BYTE.take(data)
        lead_offsets = np.flatnonzero(data >= 0xC2)
        prefixes = data[lead_offsets].astype(np.int32) << 8 | data[lead_offsets + 1]
        for low, high, size in _SEPARATOR_RANGES:
            in_word[
                lead_offsets[(prefixes >= low) & (prefixes <= high), None]
                + np.arange(size)
            ] = False
        low, high, size = _IDEOGRAPH_RANGE
        cjk_starts = lead_offsets[(prefixes >= low) & (prefixes <= high)]
        starts, ends = find_true_runs(
            in_word, np.concatenate([text_starts, cjk_starts, cjk_starts + size])
        )
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends - self.starts)

    def stem_hashes(self, size: int) -> np.ndarray:
        """Hash each word's first `size` bytes, adding 1 to distinguish stems from whole words."""
        return (
            hash_ranges(
                self.data, self.starts, np.minimum(self.ends - self.starts, size)
            )
            + 1
        )

    def places(self, text_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the words within one text, in code points."""
        start, stop = self.text_starts[text_id : text_id + 2]
        char_starts = start + np.flatnonzero(self.data[start:stop] & 0xC0 != 0x80)
        word_slice = slice(*self.bounds[text_id : text_id + 2])
        return char_starts.searchsorted(
            self.starts[word_slice]
        ), char_starts.searchsorted(self.ends[word_slice])
