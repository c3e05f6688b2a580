"""Range coding for blocks of token ids, using an adaptive mixture of order-0 to order-2 models.

A block is split into lanes that each have their own coder and advance in lockstep, so NumPy can
vectorise across lanes. All lanes update one shared model, which is reset for every block.

Layout, little-endian: the header (magic, id count, alphabet size, lane count, CRC-32 of the ids),
each lane's number of 32-bit code words as uint16, the code words, and a CRC-32 of all prior bytes.
"""

from __future__ import annotations

import struct
import zlib
from typing import NamedTuple

import numpy as np

from foldspar.llm.arrays import sizes_to_offsets

_MAGIC = b"FRC2"
_HEADER = struct.Struct("<4sQIII")
_IDS_PER_LANE = 500
# Number of ids coded per lane between model updates.
_STEPS_PER_UPDATE = 4
# The updates after which the order-0 and order-1 counts are rebuilt. A block's magic selects its
# schedule, so that files in the first format version stay readable.
_RECOUNT_SCHEDULES = {
    b"FRC1": (1, 4, 12, 36),
    _MAGIC: (1, 4, 12, *range(24, _IDS_PER_LANE // _STEPS_PER_UPDATE, 24)),
}

_ID_BITS, _SLOT_BITS, _LEVEL_BITS = 19, 18, 4
_ID_MASK = (1 << _ID_BITS) - 1
_TOP_LEVEL = (1 << _LEVEL_BITS) - 1
_ENTRY_BITS = _ID_BITS + _LEVEL_BITS
_FREQUENCY_BITS, _WEIGHT_BITS = 20, 10
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_WORD_BITS = 32
_FULL_RANGE = np.iinfo(np.uint64).max


def _at(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `table[indices]`, using clip mode to minimise bounds-checking overhead."""
    return table.take(indices, mode="clip")


class _Mixture(NamedTuple):
    """Order-0 frequencies times `scale`, plus extra mass on the ids predicted by orders 1 and 2."""

    scale: np.ndarray
    first: np.ndarray
    first_mass: np.ndarray
    second: np.ndarray
    second_mass: np.ndarray


class _ContextModel:
    """Predicts an id from the previous two, using integers for cross-platform determinism.

    Order 0 counts ids. Order 1 predicts the most frequent successor of the last id, and order 2 a
    recent successor of the last two; both store a confidence level with the id. The mixing
    weights are each order's hit rate at those confidence levels.
    """

    def __init__(self, alphabet_size: int, magic: bytes):
        self.alphabet = alphabet_size
        self.recount_lessons = _RECOUNT_SCHEDULES[magic]
        self.order2 = np.zeros(1 << _SLOT_BITS, np.int32)
        self.outcomes = np.tile([[8], [1], [1]], 2 << 2 * _LEVEL_BITS)
        self._predictions: list[tuple[np.ndarray, ...]] = []
        self._reweigh()
        self._recount(np.zeros((2, 1), np.int32))

    def _reweigh(self) -> None:
        weights = self.outcomes * ((1 << _WEIGHT_BITS) - 1) // self.outcomes.sum(axis=0)
        _, weight1, weight2 = weights.astype(np.int32)
        self.weights = weight1 << _WEIGHT_BITS | weight2

    def _recount(self, history: np.ndarray) -> None:
        id_counts = np.bincount(history[1:].ravel(), minlength=self.alphabet)
        smoothed = 64 * id_counts + 1
        frequencies = (
            1 + smoothed * ((1 << _FREQUENCY_BITS) - self.alphabet) // smoothed.sum()
        )
        self.below = sizes_to_offsets(frequencies).astype(np.int32)
        self._id_at = None
        codes = history.astype(np.uint32 if self.alphabet <= 1 << 16 else np.int64)
        bigrams, counts = np.unique(
            codes[1:-1] * self.alphabet + codes[2:], return_counts=True
        )
        contexts, successors = np.divmod(bigrams, self.alphabet)
        top_successors = np.zeros(self.alphabet, np.int64)
        np.maximum.at(top_successors, contexts, counts << _ID_BITS | successors)
        confidence = (top_successors >> _ID_BITS << _LEVEL_BITS) // (id_counts + 2)
        self.order1 = (confidence << _ID_BITS | top_successors & _ID_MASK).astype(
            np.int32
        )

    def predict(self, before: np.ndarray, last: np.ndarray) -> _Mixture:
        hashes = before * 0x2F0B4C47 + last * 0x1B873593
        slots = (hashes.view(np.uint32) >> 32 - _SLOT_BITS).astype(np.intp)
        entry1 = _at(self.order1, last)
        entry2 = _at(self.order2, slots)
        pred1 = entry1 & _ID_MASK
        pred2 = entry2 & _ID_MASK
        confidence = entry2 >> _ID_BITS & _TOP_LEVEL
        state = (entry1 >> _ID_BITS << _LEVEL_BITS | confidence) << 1 | (pred1 == pred2)
        self._predictions.append((pred1, pred2, state, slots, confidence))
        weights = _at(self.weights, state)
        weight1 = weights >> _WEIGHT_BITS
        weight2 = weights & (1 << _WEIGHT_BITS) - 1
        masses = weight1 << _FREQUENCY_BITS, weight2 << _FREQUENCY_BITS
        scale = (1 << _WEIGHT_BITS) - weight1 - weight2
        return _Mixture(scale, pred1, masses[0], pred2, masses[1])

    def interval(
        self, mixture: _Mixture, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each id's cumulative frequency interval in the mixture."""
        scale, pred1, mass1, pred2, mass2 = mixture
        cdf_low = _at(self.below, ids)
        cdf_high = _at(self.below[1:], ids)
        start = scale * cdf_low + mass1 * (pred1 < ids) + mass2 * (pred2 < ids)
        size = (
            scale * (cdf_high - cdf_low)
            + mass1 * (pred1 == ids)
            + mass2 * (pred2 == ids)
        )
        return start.astype(np.uint64), size.astype(np.uint64)

    def find(self, mixture: _Mixture, points: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain `points`.

        Subtracts the order-1 and order-2 masses, then inverts the order-0 CDF.
        """
        if self._id_at is None:
            ids = np.arange(self.alphabet, dtype=np.min_scalar_type(self.alphabet))
            self._id_at = np.repeat(ids, np.diff(self.below))
        scale, pred1, mass1, pred2, mass2 = mixture
        offset1 = points - scale * _at(self.below, pred1) - mass2 * (pred2 < pred1)
        offset2 = points - scale * _at(self.below, pred2) - mass1 * (pred1 <= pred2)
        points = points - np.minimum(np.maximum(offset1, 0), mass1)
        points -= np.minimum(np.maximum(offset2, 0), mass2)
        return _at(self._id_at, (points / scale).astype(np.intp))

    def learn(self, history: np.ndarray) -> None:
        """Update the model by scoring the pending predictions against the actual ids.

        `history` has two rows of zero padding, followed by one row per step.
        """
        pred1, pred2, state, slots, confidence = (
            np.concatenate(steps, axis=None) for steps in zip(*self._predictions)
        )
        self._predictions.clear()
        ids = history[-_STEPS_PER_UPDATE:].ravel()
        order2_hit = pred2 == ids
        outcome = order2_hit.astype(np.int32) + (order2_hit | (pred1 == ids))
        flat_indices = outcome * self.outcomes.shape[1] + state
        self.outcomes += np.bincount(
            flat_indices, minlength=self.outcomes.size
        ).reshape(3, -1)
        self._reweigh()

        new_pred2 = ids + (pred2 - ids) * (confidence > 0)
        confidence = np.maximum(
            np.minimum(confidence + 2, _TOP_LEVEL) * order2_hit, confidence * 3 >> 2
        )
        # A priority in the high bits resolves conflicts between lanes that write the same slot.
        priorities = (np.arange(len(ids), dtype=np.int32) & 0xFF) << _ENTRY_BITS
        self.order2[slots] = 0
        np.maximum.at(
            self.order2, slots, priorities | confidence << _ID_BITS | new_pred2
        )

        # Frequencies stabilise as counts grow, so recount often at first, then at fixed intervals.
        if (len(history) - 2) // _STEPS_PER_UPDATE in self.recount_lessons:
            self._recount(history)


class _RangeEncoders:
    """One 64-bit range encoder per lane. Carries that overflow a word propagate in `finish`."""

    def __init__(self, num_lanes: int, steps: int):
        self.low = np.zeros(num_lanes, np.uint64)
        self.range = np.full(num_lanes, _FULL_RANGE, np.uint64)
        # One column per lane, so that lanes write to adjacent memory.
        self.words = np.zeros((steps + 2) * num_lanes, np.uint64)
        self.latest = np.arange(num_lanes) - num_lanes

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        unit = self.range >> _TOTAL_BITS
        self._raise(unit * start)
        self.range = unit * size
        self._shift((self.range < 1 << _WORD_BITS).nonzero()[0])

    def _raise(self, increment: np.ndarray) -> None:
        self.low += increment
        self.words[self.latest[self.low < increment]] += 1

    def _shift(self, lanes: np.ndarray) -> None:
        low = self.low[lanes]
        positions = self.latest[lanes] + len(self.low)
        self.words[positions], self.low[lanes] = low >> _WORD_BITS, low << _WORD_BITS
        self.latest[lanes] = positions
        self.range[lanes] <<= _WORD_BITS

    def finish(self) -> bytes:
        num_lanes = len(self.low)
        # With a wide range, one rounded-up word decodes correctly regardless of the next word.
        is_wide = self.range >= 2 << _WORD_BITS
        self._raise(is_wide * np.uint64((1 << _WORD_BITS) - 1))
        self._shift(np.arange(num_lanes))
        self._shift(np.flatnonzero(~is_wide))
        word_counts = self.latest // num_lanes + 1
        rows = self.words.reshape(-1, num_lanes)[: word_counts.max()]
        words = rows.T[np.arange(len(rows)) < word_counts[:, None]]
        while (carries := words >> _WORD_BITS).any():
            words -= carries << _WORD_BITS
            words[:-1] += carries[1:]
        return word_counts.astype("<u2").tobytes() + words.astype("<u4").tobytes()


class _RangeDecoders:
    """Per-lane decoders for `_RangeEncoders`. `code` is relative to the range's lower bound."""

    def __init__(self, num_lanes: int, payload: memoryview):
        self.words = np.pad(np.frombuffer(payload, "<u4", offset=2 * num_lanes), (0, 1))
        starts = sizes_to_offsets(np.frombuffer(payload, "<u2", num_lanes))[:-1]
        self.code = (
            self.words[starts].astype(np.uint64) << _WORD_BITS | self.words[starts + 1]
        )
        self.range = np.full(num_lanes, _FULL_RANGE, np.uint64)
        self.cursors = starts + 2

    def points(self) -> np.ndarray:
        return (self.code // (self.range >> _TOTAL_BITS)).view(np.int64)

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        unit = self.range >> _TOTAL_BITS
        self.code -= unit * start
        self.range = unit * size
        (lanes,) = (self.range < 1 << _WORD_BITS).nonzero()
        cursors = self.cursors[lanes]
        self.code[lanes] = self.code[lanes] << _WORD_BITS | self.words[cursors]
        self.range[lanes] <<= _WORD_BITS
        self.cursors[lanes] = cursors + 1


def encode_block(ids: np.ndarray) -> bytes:
    """Compress ids from 0 to 524,287 into a block that can be decoded independently."""
    alphabet_size = int(ids.max(initial=0)) + 1
    if alphabet_size > 1 << _ID_BITS or ids.min(initial=0) < 0:
        raise ValueError(f"Token ids must be from 0 to {_ID_MASK}.")
    num_lanes = max(1, -(-len(ids) // _IDS_PER_LANE))
    steps = -(-len(ids) // num_lanes)
    history = np.zeros((steps + 2, num_lanes), np.int32)
    history[2:] = (
        np.pad(ids, (0, num_lanes * steps - len(ids))).reshape(num_lanes, steps).T
    )
    model = _ContextModel(alphabet_size, _MAGIC)
    encoders = _RangeEncoders(num_lanes, steps)
    for step in range(0, steps, _STEPS_PER_UPDATE):
        if step:
            model.learn(history[: step + 2])
        batch = history[step : step + _STEPS_PER_UPDATE + 2]
        mixture = model.predict(batch[:-2], batch[1:-1])
        for start, size in zip(*model.interval(mixture, batch[2:])):
            encoders.narrow(start, size)
    header = _HEADER.pack(
        _MAGIC, len(ids), alphabet_size, num_lanes, zlib.crc32(ids.astype("<u4"))
    )
    body = header + encoders.finish()
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into ids. Raises ValueError if its bytes or the ids fail their checksum."""
    magic = bytes(block[:4])
    body = memoryview(block)[:-4]
    if (
        magic not in _RECOUNT_SCHEDULES
        or zlib.crc32(body).to_bytes(4, "little") != block[-4:]
    ):
        raise ValueError(
            "A block of token ids is damaged: its checksum does not match."
        )
    _, num_ids, alphabet_size, num_lanes, checksum = _HEADER.unpack_from(body)
    steps = -(-num_ids // num_lanes)
    history = np.zeros((steps + 2, num_lanes), np.int32)
    model = _ContextModel(alphabet_size, magic)
    decoders = _RangeDecoders(num_lanes, body[_HEADER.size :])
    for step in range(steps):
        if step and step % _STEPS_PER_UPDATE == 0:
            model.learn(history[: step + 2])
        mixture = model.predict(history[step], history[step + 1])
        history[step + 2] = model.find(mixture, decoders.points())
        decoders.narrow(*model.interval(mixture, history[step + 2]))
    ids = history[2:].astype("<u4").T.ravel()[:num_ids]
    if zlib.crc32(ids) != checksum:
        raise ValueError(
            "A block of token ids does not decode to the ids that were written."
        )
    return ids
