"""Vectorized text operations on flat NumPy arrays, avoiding per-byte and per-word Python loops."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
_CHUNK_BYTES = 2**18
_BYTES_PER_ROW = 64
_ALLOCATOR_BLOCK = 30 * 2**20
_MAX_BLOCKWISE_SPAN = 32
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """Variable-length rows: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.bounds.tolist())
        )

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``weights``, which has one entry per value."""
        dtype = np.float64 if weights.dtype.kind == "f" else np.int64
        non_empty = self.lengths > 0
        sums = np.zeros((len(non_empty), *weights.shape[1:]), dtype)
        sums[non_empty] = np.add.reduceat(
            weights, self.bounds[:-1][non_empty], dtype=dtype
        )
        return sums

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert rows of bytes to an Arrow binary array."""
        buffers = [
            None,
            pa.array(self.bounds, pa.int32()).buffers()[1],
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)


def bounds_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def from_lists(lists: pa.Array) -> RaggedArray:
    """Convert a numeric Arrow list array to a ragged array, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return RaggedArray(
        lists.flatten().to_numpy(zero_copy_only=False), bounds_from_lengths(lengths)
    )


def to_utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return the bytes of each string or binary value."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def chunks(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each about ``chunk_bytes`` plus at most one text."""
    # Allocate and free a large block so the C allocator reuses the memory of smaller arrays
    # instead of returning it to the OS and page-faulting it back in for every chunk.
    np.empty(_ALLOCATOR_BLOCK, np.uint8)
    row_offsets = bounds_from_lengths(to_utf8_bytes(texts).lengths + _BYTES_PER_ROW)[
        :-1
    ]
    release_memory()
    for start, stop in pairwise(run_bounds(row_offsets // chunk_bytes).tolist()):
        yield texts[start:stop]
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS, so long-lived workers don't stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lower_ascii(data: RaggedArray) -> RaggedArray:
    """Lowercase ASCII letters, leaving other bytes unchanged."""
    is_upper = data.values - np.uint8(ord("A")) < 26
    return RaggedArray(
        data.values + is_upper.view(np.uint8) * np.uint8(32), data.bounds
    )


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return data & 0xC0 != 0x80


def code_points(data: RaggedArray) -> RaggedArray:
    """Decode rows of valid UTF-8 into code points."""
    decoded = np.frombuffer(
        data.values.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    continuations = np.flatnonzero(~is_code_point_start(data.values))
    return RaggedArray(
        decoded, data.bounds - np.searchsorted(continuations, data.bounds)
    )


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, tab, LF, VT, FF or CR)."""
    return (data != 32) & (data - np.uint8(9) > 4)


def word_spans(data: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return each row's word start offsets in ``data.values``, and the word lengths in bytes."""
    in_word = is_word_byte(data.values)
    mid_word = np.zeros(len(in_word) + 1, bool)
    mid_word[1:-1] = in_word[1:] & in_word[:-1]
    mid_word[data.bounds] = False
    starts = np.flatnonzero(in_word & ~mid_word[:-1])
    ends = np.flatnonzero(in_word & ~mid_word[1:])
    return RaggedArray(starts, np.searchsorted(starts, data.bounds)), ends - starts + 1


def word_hashes(data: RaggedArray) -> RaggedArray:
    """Compute a 64-bit hash of each word in each row."""
    starts, lengths = word_spans(data)
    return RaggedArray(hash_spans(data.values, starts.values, lengths), starts.bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects every output bit."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def scale_to_range(hashes: np.ndarray, size: int) -> np.ndarray:
    """Map hashes uniformly onto ``[0, size)``, preserving order. Requires ``size < 2**32``."""
    scaled = hashes >> np.uint64(32)
    scaled *= np.uint64(size)
    scaled >>= np.uint64(32)
    return scaled.view(np.int64)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, vectorized over 8-byte blocks for short spans."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    block_at = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    first_blocks = block_at[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    hashes = mix64(first_blocks + lengths.astype(np.uint64) * GOLDEN_RATIO_64)
    for pos in range(8, _MAX_BLOCKWISE_SPAN, 8):
        active = np.flatnonzero(lengths > pos)
        blocks = (
            block_at[starts[active] + pos]
            & _LOW_BYTES[np.minimum(lengths[active] - pos, 8)]
        )
        hashes[active] = mix64(hashes[active] ^ blocks)
    for span in np.flatnonzero(lengths > _MAX_BLOCKWISE_SPAN):
        hashes[span] = xxhash.xxh3_64_intdigest(
            padded[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def window_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a polynomial hash of the sliding window at each position, zero-padding the end."""
    padded = np.concatenate([values, np.zeros(window_size, np.uint64)])
    hashes = padded[: len(values)].copy()
    for offset in range(1, window_size):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[offset : offset + len(values)]
    return hashes
