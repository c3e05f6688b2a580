"""Batch tokenisation with a word-level cache, so each distinct word is encoded only once."""

from __future__ import annotations

import os
import string
import zlib
from functools import lru_cache
from itertools import chain, pairwise
from operator import ne

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from foldspar.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    uint64_windows,
    leading_bytes,
    mix_hash,
    concat_ranges,
    get_byte_buffers,
    find_true_runs,
)
from foldspar.sources.files import HadoopPath

# Target number of bytes of text to encode at a time.
SLICE_BYTES = 1 << 19

_SLOT_BITS = 22
_REMEMBERED_WORDS = 1 << 21
_KEY_BYTES = 24
_SIZE_BITS = 32
_LATIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_PROBE_TEXT = "It's 10 o'clock.  Next,\tone\r\nline... \x0b\x0cÉcole Straße café! ΟΔΟΣ e\u0301 a,'s x.y"


class _WordCache:
    """A hash table from words to token ids, keyed by the word's bytes to rule out false hits.

    Each word maps to a packed span: its offset into `ids` in the high bits and its token count in
    the low bits.
    """

    def __init__(self, words: int, ids: int):
        self.slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self.entries = np.zeros((1 + words, _KEY_BYTES // 8 + 1), np.uint64)
        self.ids = np.zeros(ids, np.uint32)
        self.used_entries, self.used_ids = 1, 0

    def has_room(self, words: int, ids: int) -> bool:
        free_entries = len(self.entries) - self.used_entries
        return words <= free_entries and ids <= len(self.ids) - self.used_ids

    @staticmethod
    def keys(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Build keys from word prefixes, adding one to each byte so that only padding is zero."""
        chunks = uint64_windows(data + 1)
        keys = np.zeros((_KEY_BYTES // 8, len(starts)), np.uint64)
        keys[0] = leading_bytes(chunks, starts, sizes)
        for offset in range(8, _KEY_BYTES, 8):
            long_indices = np.flatnonzero(sizes > offset)
            remainder = starts[long_indices] + offset, sizes[long_indices] - offset
            keys[offset // 8, long_indices] = leading_bytes(chunks, *remainder)
        return keys

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return (mix_hash(keys[0] + 31 * keys[1] + keys[2]) >> 64 - _SLOT_BITS).view(
            np.int64
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed span for each key and the indices of cache misses."""
        entries = self.entries.take(self.slots[self._slots(keys)], axis=0).T
        return entries[-1].astype(np.int64), np.flatnonzero(
            np.any(list(map(ne, entries, keys)), 0)
        )

    def add(
        self, keys: np.ndarray, is_full_key: np.ndarray, id_lists: list[list[int]]
    ) -> np.ndarray:
        """Store token ids and return their spans. Only keys marked `is_full_key` can be looked up."""
        ids, offsets = _flatten(id_lists)
        spans = self.used_ids + offsets[:-1] << _SIZE_BITS | np.diff(offsets)
        rows = self.used_entries + np.arange(len(id_lists))
        self.ids[self.used_ids : self.used_ids + len(ids)] = ids
        self.entries[rows] = np.column_stack([*keys, spans.view(np.uint64)])
        self.slots[self._slots(keys)[is_full_key]] = rows[is_full_key]
        self.used_entries += len(id_lists)
        self.used_ids += len(ids)
        return spans

    def read(self, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids for `spans` and each word's token count."""
        sizes = spans & (1 << _SIZE_BITS) - 1
        return self.ids[concat_ranges(spans >> _SIZE_BITS, sizes)], sizes


class TextEncoder:
    """A tokenizer that caches token ids per word.

    Caching is valid for byte-level tokenizers that lowercase text, drop whitespace and split letters
    from punctuation. If a probe shows the tokenizer is incompatible, whole texts are encoded instead.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = _WordCache(0, 0)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        punctuation = set(string.punctuation).difference(*added_tokens)
        self._mark_table = bytes(chr(byte) in punctuation for byte in range(256))
        probe = pa.array([_PROBE_TEXT, *added_tokens])
        self._by_word = np.array_equal(
            self._encode_words(probe)[0], self._encode_whole(probe)[0]
        )

    def encode(
        self, texts: pa.Array, eos_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and text offsets, appending `eos_id` to each text if given."""
        ids, offsets = (
            self._encode_words(texts) if self._by_word else self._encode_whole(texts)
        )
        if eos_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten([self._ids(text) for text in texts.to_pylist()])

    def _split(
        self, data: np.ndarray, text_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split words on ASCII whitespace and before punctuation that follows a Latin letter."""
        is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        punct_indices = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(self._mark_table), bool)
        )
        lead_byte = data.take(punct_indices - 2, mode="clip")
        last_byte = data[punct_indices - 1] | 0x20
        is_accented = (lead_byte == 0xC3) & (last_byte != "÷".encode()[1])
        punct_indices = punct_indices[
            (last_byte >= ord("a")) & (last_byte <= ord("z")) | is_accented
        ]
        starts, ends = find_true_runs(
            is_word_byte, np.concatenate([text_starts, punct_indices])
        )
        return starts, ends - starts

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_starts = get_byte_buffers(texts)
        starts, sizes = self._split(data, text_starts)
        # Normalisation at most triples the byte count, and each byte yields at most one token.
        if not self._memory.has_room(len(starts), 3 * len(data)):
            capacity = _REMEMBERED_WORDS + len(starts), 6 * _REMEMBERED_WORDS + 3 * len(
                data
            )
            self._memory = _WordCache(*capacity)
        keys = self._memory.keys(data, starts, sizes)
        spans, misses = self._memory.find(keys)
        miss_bytes = data[concat_ranges(starts[misses], sizes[misses])]
        miss_words = (
            binary_array(miss_bytes, sizes[misses])
            .cast(pa.string())
            .dictionary_encode()
        )
        codes = miss_words.indices.to_numpy()
        unique_misses = misses[np.unique(codes, return_index=True)[1]]
        id_lists = self._encode_new(miss_words.dictionary)
        spans[misses] = self._memory.add(
            keys[:, unique_misses], sizes[unique_misses] < _KEY_BYTES, id_lists
        )[codes]
        ids, counts = self._memory.read(spans)
        return ids, sizes_to_offsets(counts)[np.searchsorted(starts, text_starts)]

    def _encode_new(self, words: pa.Array) -> list[list[int]]:
        """Encode uncached words. All-Latin words are single pre-tokens, so go straight to the model."""
        is_latin = pc.match_substring_regex(words, _LATIN_WORD).to_numpy(
            zero_copy_only=False
        )
        words = words.to_numpy(zero_copy_only=False)
        pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        ((joined, _),) = pre_tokenizer.pre_tokenize_str(
            " " + " ".join(words[is_latin]).lower()
        )
        tokens = map(self._tokenizer.model.tokenize, joined[1:].split(joined[0]))
        return [
            [token.id for token in next(tokens)] if is_latin_word else self._ids(word)
            for word, is_latin_word in zip(words.tolist(), is_latin.tolist())
        ]


def _flatten(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    return np.fromiter(chain.from_iterable(id_lists), np.uint32), sizes_to_offsets(
        sizes
    )


_get_cached_encoder = lru_cache(maxsize=1)(TextEncoder)


class SharedTokenizer:
    """A `tokenizers` file that is read once and broadcast, so executors need no local copy.

    A path without a URI scheme refers to a local file on the machine that submits the job.
    """

    def __init__(self, spark: SparkSession, path: str):
        source = HadoopPath(
            spark, path if "://" in path else f"file://{os.path.abspath(path)}"
        )
        self._definition: Broadcast[str] = spark.sparkContext.broadcast(
            source.read_text()
        )

    def encode(
        self, texts: pa.Array, eos_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Call `TextEncoder.encode` on an encoder cached for the lifetime of the Python worker."""
        return _get_cached_encoder(self._definition.value).encode(texts, eos_id)


def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> list[int]:
    """Compute the CRC-32 of each token id sequence, serialised as little-endian uint32."""
    ids = np.ascontiguousarray(ids, "<u4")
    return [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())]


def to_id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert flattened token ids and their offsets to an `array<int>` column."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))
