"""Shingle sets and their one-permutation MinHash signatures."""

from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm import arrays
from orderloom.llm.arrays import RaggedArray

EMPTY_BIN = np.uint64(2**64 - 1)

_PROBES_PER_BATCH = 2_048


class Shingling(NamedTuple):
    """Settings for splitting text into ASCII-lowercased shingles of ``width`` words or characters.

    Leading and trailing whitespace is ignored. A text shorter than ``width`` units becomes a single
    shingle, and a text with no words has none. Shingles are stored as 64-bit hashes.
    """

    unit: Literal["word", "character"]
    width: int

    def hashes(self, texts: pa.Array) -> RaggedArray:
        """Return the shingle hashes of each text in order, including duplicates."""
        data = arrays.lower_ascii(arrays.to_utf8_bytes(pc.ascii_trim_whitespace(texts)))
        tokens = (
            arrays.word_hashes(data)
            if self.unit == "word"
            else arrays.code_points(data)
        )
        lengths = tokens.lengths
        hashes = arrays.window_hashes(tokens.values, self.width)
        for length in set(lengths[(0 < lengths) & (lengths < self.width)].tolist()):
            starts = tokens.bounds[:-1][lengths == length]
            short_text_tokens = tokens.values[
                starts[:, None] + np.arange(length)
            ].ravel()
            hashes[starts] = (
                arrays.mix64(arrays.window_hashes(short_text_tokens, length)[::length])
                + length
            )
        is_valid = np.ones(len(hashes), bool)
        for length in range(1, self.width):
            is_valid[tokens.bounds[1:][lengths > length] - length] = False
        hashes = hashes[is_valid]
        hashes ^= hashes >> np.uint64(32)
        hashes *= arrays.GOLDEN_RATIO_64
        return RaggedArray(
            hashes,
            arrays.bounds_from_lengths(
                np.maximum(lengths - self.width + 1, lengths > 0)
            ),
        )

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return the sorted, distinct shingle hashes of each text."""
        hashes = self.hashes(texts)
        for row in hashes.rows():
            row.sort()
        is_first = np.ones(len(hashes.values) + 1, bool)
        is_first[1:-1] = hashes.values[1:] != hashes.values[:-1]
        is_first[hashes.bounds] = True
        return RaggedArray(
            hashes.values[is_first[:-1]],
            arrays.bounds_from_lengths(hashes.totals(is_first[:-1])),
        )


def signatures(hashes: RaggedArray, bins: int) -> np.ndarray:
    """Compute ``bins`` MinHash values per row of hashes. Empty rows are all :data:`EMPTY_BIN`.

    Each hash maps to one bin, so a signature takes one pass regardless of its length. Two
    signatures match in a bin with probability equal to the Jaccard similarity of their sets.
    """
    lengths = hashes.lengths
    min_hashes = np.full(len(lengths) * bins, EMPTY_BIN)
    flat_idx = arrays.scale_to_range(hashes.values, bins)
    flat_idx += np.repeat(np.arange(len(lengths)) * bins, lengths)
    np.minimum.at(min_hashes, flat_idx, hashes.values)
    return _densify(min_hashes.reshape(-1, bins), lengths > 0)


def _densify(min_hashes: np.ndarray, has_values: np.ndarray) -> np.ndarray:
    """Fill empty bins using optimal densification (Shrivastava, 2017).

    Each empty bin follows its own random probe sequence, identical across sets, and copies the
    first non-empty bin. Once few empty bins remain, multiple probes are batched per iteration.
    """
    bins = min_hashes.shape[1]
    is_empty = min_hashes == EMPTY_BIN
    empty_idx = np.flatnonzero(is_empty & has_values[:, None])
    columns, attempt = empty_idx % bins, 1
    while len(empty_idx):
        num_probes = min(attempt, 1 + _PROBES_PER_BATCH // len(empty_idx))
        probe_hashes = arrays.mix64(
            np.arange(attempt * bins, (attempt + num_probes) * bins, dtype=np.uint64)
        )
        offsets = arrays.scale_to_range(probe_hashes, bins).reshape(
            num_probes, bins
        ) - np.arange(bins)
        probe_idx = offsets.take(columns, axis=1) + empty_idx
        if num_probes > 1:
            probe_idx[0] = probe_idx[
                is_empty.take(probe_idx).argmin(axis=0), np.arange(len(empty_idx))
            ]
        min_hashes.put(empty_idx, min_hashes.take(probe_idx[0]))
        still_empty = np.flatnonzero(is_empty.take(probe_idx[0]))
        empty_idx = empty_idx[still_empty]
        columns = columns[still_empty]
        attempt = attempt + num_probes
    return min_hashes


def band_keys(hashes: RaggedArray, bands: int, band_size: int) -> np.ndarray:
    """Return one LSH key per band of ``band_size`` signature bins for each row of hashes."""
    banded = signatures(hashes, bands * band_size).reshape(-1, band_size, bands)
    keys = np.arange(bands, dtype=np.uint64)
    for position in range(band_size):
        keys = keys * arrays.GOLDEN_RATIO_64 + banded[:, position]
    return arrays.mix64(keys)
