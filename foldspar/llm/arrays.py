"""NumPy helpers for ragged arrays, hashing and Arrow string buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given consecutive segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def iter_chunk_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive segments whose total size is at most `max_size`.

    An oversized segment gets its own slice.
    """
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def find_true_runs(
    mask: np.ndarray, split_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of runs of true values, splitting at `split_points`."""
    is_boundary = np.ones(len(mask) + 1, bool)
    np.not_equal(mask[1:], mask[:-1], out=is_boundary[1:-1])
    is_boundary[split_points] = True
    return (
        np.flatnonzero(mask & is_boundary[:-1]),
        np.flatnonzero(mask & is_boundary[1:]) + 1,
    )


def get_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array by splitting `data` into values of the given sizes."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the 8-byte sliding window at each position as a uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def leading_bytes(
    windows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Read the first eight bytes of each range from `uint64_windows`, zero-padding short ranges."""
    return windows[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values."""
    values = values * ODD_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= ODD_MULTIPLIER
    return values


def hash_ranges(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range. The high bits are the best mixed."""
    windows = uint64_windows(data)
    hashes = mix_hash(leading_bytes(windows, starts, sizes))
    active, offset = np.flatnonzero(sizes > 8), 8
    while len(active):
        remaining = sizes[active] - offset
        hashes[active] = mix_hash(
            hashes[active] ^ leading_bytes(windows, starts[active] + offset, remaining)
        )
        active, offset = active[remaining > 8], offset + 8
    return hashes
