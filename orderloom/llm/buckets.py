"""LSH bucketing: find texts whose MinHash signatures match in at least one band.

Nearly every band key is unique, and one row per key would be larger than the texts themselves. Keys
are therefore shuffled as arrays, one per slot (a partition of the key space), and only colliding
keys are expanded into rows.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, shiftrightunsigned, xxhash64

from orderloom.llm import arrays
from orderloom.llm.arrays import RaggedArray
from orderloom.llm.minhash import Shingling, band_keys
from orderloom.session import get_shuffle_partitions

SHORT_HASH_BITS = 56

_TEXT_BYTES_PER_SLOT = 4 * 2**20
_BATCHES_PER_FLUSH = 8
# Maximum texts per bucket in one flush before the bucket is salted to avoid skew.
_HOT_BUCKET_THRESHOLD = 16


def short_text_hash(text: Column | str) -> Column:
    """Return a short hash of a text. Matching uses full texts, so collisions add no false matches."""
    return shiftrightunsigned(xxhash64(text), 64 - SHORT_HASH_BITS).alias("handle")


def find_shared_buckets(
    texts_df: DataFrame,
    text_bytes: int,
    shingling: Shingling,
    bands: int,
    band_size: int,
) -> DataFrame:
    """Return the ``buckets`` that each duplicate or similar text shares with other distinct texts.

    Results are keyed by text hash (``handle``). ``text_bytes`` is the approximate size of the
    ``text`` column. Texts with no words are not bucketed.
    """
    num_slots = max(
        text_bytes // _TEXT_BYTES_PER_SLOT,
        get_shuffle_partitions(texts_df.sparkSession),
    )

    def compute_band_keys(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text_hashes, first_idx, counts = np.unique(
            batch["handle"], return_index=True, return_counts=True
        )
        shingles = map(shingling.hashes, arrays.chunks(batch["text"].take(first_idx)))
        keys, sizes = zip(
            *((band_keys(chunk, bands, band_size), chunk.lengths) for chunk in shingles)
        )
        non_empty = np.flatnonzero(np.concatenate(sizes))
        return (
            text_hashes[non_empty],
            counts[non_empty],
            np.concatenate(keys)[non_empty],
        )

    def emit_band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffered in batched(map(compute_band_keys, batches), _BATCHES_PER_FLUSH):
            text_hashes, counts, keys = map(np.concatenate, zip(*buffered))
            text_hashes, first_idx, inverse_idx = np.unique(
                text_hashes, return_index=True, return_inverse=True
            )
            keys = keys[first_idx] & ~np.uint64(1)
            is_duplicate = np.bincount(inverse_idx, counts) > 1
            # Only first-band keys are odd. Exact duplicates emit that key twice.
            keys[:, 0] |= np.uint64(1)
            entry_hashes = np.append(
                text_hashes.repeat(bands), text_hashes[is_duplicate]
            )
            yield from _partition_entries(
                entry_hashes, np.append(keys, keys[is_duplicate, 0]), num_slots
            )

    return (
        texts_df.select(short_text_hash("text"), "text")
        .mapInArrow(
            emit_band_keys, "slot long, salt long, keys array<int>, handles array<long>"
        )
        .groupBy("slot", "salt")
        .applyInArrow(_find_bucket_collisions, "bucket long, handle long")
        .groupBy("handle")
        .agg(collect_set("bucket").alias("buckets"))
    )


def _partition_entries(
    text_hashes: np.ndarray, keys: np.ndarray, num_slots: int
) -> Iterator[pa.RecordBatch]:
    """Partition entries by slot. A bucket ID is its slot plus 32 more bits of the band key.

    A bucket that is hot within this flush is already known to be shared. Its texts go to a salted
    group specific to the flush, and one representative also goes to the unsalted group to match
    entries from other flushes.
    """
    buckets = arrays.scale_to_range(keys, num_slots) << 32 | keys.astype(np.uint32)
    order = np.argsort(buckets)
    buckets = buckets[order]
    text_hashes = text_hashes[order]
    runs = RaggedArray(buckets, arrays.run_bounds(buckets))
    is_hot = np.repeat(runs.lengths > _HOT_BUCKET_THRESHOLD, runs.lengths)
    is_unsalted = ~is_hot
    is_unsalted[runs.bounds[:-1]] = True
    for salt, mask in ((0, is_unsalted), (text_hashes.sum() | 1, is_hot)):
        slot = buckets[mask] >> 32
        bounds = arrays.run_bounds(slot)
        yield pa.record_batch(
            {
                "slot": slot[bounds[:-1]],
                "salt": np.full(len(bounds) - 1, salt, np.int64),
                "keys": RaggedArray(buckets[mask].astype(np.int32), bounds).to_lists(),
                "handles": RaggedArray(text_hashes[mask], bounds).to_lists(),
            }
        )


def _find_bucket_collisions(entries: pa.Table) -> pa.Table:
    """Return a slot's entries whose key spans multiple texts, plus exact duplicates with a null bucket."""
    keys, text_hashes = (
        pc.list_flatten(entries[name]).to_numpy() for name in ("keys", "handles")
    )
    order = np.argsort(keys)
    keys = keys[order]
    text_hashes = text_hashes[order]
    runs = RaggedArray(text_hashes, arrays.run_bounds(keys))
    starts = runs.bounds[:-1]
    mismatch_counts = runs.totals(
        text_hashes != text_hashes[starts].repeat(runs.lengths)
    )
    is_shared = (mismatch_counts > 0).repeat(runs.lengths)
    output_mask = is_shared.copy()
    output_mask[starts[(runs.lengths > 1) & (keys[starts] & 1 == 1)]] = True
    buckets = np.int64(entries["slot"][0].as_py() << 32) | keys[output_mask].view(
        np.uint32
    )
    shared_buckets = pa.array(buckets, mask=~is_shared[output_mask])
    return pa.table({"bucket": shared_buckets, "handle": text_hashes[output_mask]})
