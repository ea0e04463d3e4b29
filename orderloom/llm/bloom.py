"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

Each count is rounded down to one of a few geometrically spaced levels, and its key is inserted once
per level up to that one. A lookup probes successive levels until the first miss, so a level is
never underestimated, and the probability of overestimating falls steeply with each extra level.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from orderloom.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    bounds_from_lengths,
    scale_to_range,
    mix64,
)

# These settings give a false positive rate of about 1% per probe.
BITS_PER_ENTRY = 12
_BITS_PER_PROBE = 5

# The minimum count per level (from level 1) and the estimated count per level (from level 0).
_LEVEL_MIN_COUNTS = np.unique(np.ceil(1.5 ** np.arange(100))).astype(np.int64)
LEVEL_COUNTS = np.append(
    0, np.sqrt(_LEVEL_MIN_COUNTS[:-1] * (_LEVEL_MIN_COUNTS[1:] - 1.0))
)
LEVELS = len(LEVEL_COUNTS)


def quantise(counts: np.ndarray) -> np.ndarray:
    """Map counts to levels spaced by a factor of about 1.5. A zero count maps to level 0."""
    return np.searchsorted(_LEVEL_MIN_COUNTS, counts, side="right")


def min_count_for_level(level: int) -> int:
    """Return the smallest count that maps to ``level``, which must be at least 1."""
    return int(_LEVEL_MIN_COUNTS[level - 1])


class CountFilter(NamedTuple):
    """The filter's bit array, stored as 64-bit cells.

    All bits of a probe are in one cell, and a key's levels are in consecutive cells, so a lookup
    costs about one cache miss. Cells follow key order, so tasks that each hold a key range can
    build their filter segments independently.
    """

    cells: np.ndarray

    def levels(self, keys: np.ndarray, max_levels: np.ndarray) -> np.ndarray:
        """Look up each key's level, probing no higher than its upper bound in ``max_levels``."""
        offsets = scale_to_range(keys, len(self.cells) - LEVELS)
        result = np.zeros(len(keys), np.int64)
        active, level = np.flatnonzero(max_levels > 0), 1
        while len(active):
            masks = _probe_bits(keys[active], level)
            active = active[self.cells[offsets[active] + level] & masks == masks]
            result[active] = level
            active = active[max_levels[active] > level]
            level = level + 1
        return result


def required_cells(num_entries: int) -> int:
    """Return the number of cells needed for keys whose levels sum to ``num_entries``."""
    return num_entries * BITS_PER_ENTRY // 64 + 1 + LEVELS


def build_filter_segments(
    keys: np.ndarray, levels: np.ndarray, num_cells: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(start, cells)`` for each segment the keys populate in a filter of ``num_cells``."""
    entries = RaggedArray(np.repeat(keys, levels), bounds_from_lengths(levels))
    entry_levels = (
        np.arange(1, len(entries.values) + 1) - entries.bounds[entries.owners]
    )
    cell_indices = scale_to_range(entries.values, num_cells - LEVELS) + entry_levels
    order = np.argsort(cell_indices)
    cell_indices = cell_indices[order]
    masks = _probe_bits(entries.values, entry_levels)[order]
    splits = np.flatnonzero(np.diff(cell_indices) > LEVELS) + 1
    for segment, segment_masks in zip(
        np.split(cell_indices, splits), np.split(masks, splits)
    ):
        cells = np.zeros(segment[-1] - segment[0] + 1, np.uint64)
        np.bitwise_or.at(cells, segment - segment[0], segment_masks)
        yield int(segment[0]), cells


def _probe_bits(keys: np.ndarray, level: int | np.ndarray) -> np.ndarray:
    hashes = mix64(keys * GOLDEN_RATIO_64 + np.uint64(level))
    masks = np.zeros(len(keys), np.uint64)
    for _ in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes & np.uint64(63))
        hashes >>= np.uint64(6)
    return masks
