"""Exact n-gram counts for a corpus, keyed by 64-bit hash."""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.llm import arrays
from orderloom.llm.arrays import RaggedArray
from orderloom.llm.frames import total_text_bytes, text_or_empty
from orderloom.session import get_shuffle_partitions
from orderloom.sources.scratch import materialize

_START, _END = arrays.mix64(np.array([1, 2], np.uint64))
_BYTES_PER_SLOT = 4 * 2**20
_CHUNKS_PER_FLUSH = 64


def ngram_keys(texts: pa.Array, order: int) -> list[RaggedArray]:
    """Return the hash key of the n-gram ending at each token, for ``n`` from 1 to ``order``.

    A text's tokens are its ASCII-lowercased words followed by an end marker. The context of the
    first tokens is padded with start markers.
    """
    words = arrays.word_hashes(arrays.lower_ascii(arrays.to_utf8_bytes(texts)))
    bounds = words.bounds + np.arange(len(words.bounds))
    ngrams = [RaggedArray(np.insert(words.values, words.bounds[1:], _END), bounds)]
    for context_length in range(1, order):
        context = lag_values(ngrams[-1], _START + context_length)
        ngrams.append(
            RaggedArray(
                arrays.mix64(context * arrays.GOLDEN_RATIO_64 + ngrams[0].values),
                bounds,
            )
        )
    return ngrams


def lag_values(rows: RaggedArray, fill_value: int | float) -> np.ndarray:
    """Lag each row's values by one, starting with ``fill_value``. Rows must be non-empty."""
    shifted = np.roll(rows.values, 1)
    shifted[rows.bounds[:-1]] = fill_value
    return shifted


def count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Materialize the ``key``, length ``n`` and ``count`` of every n-gram up to ``order``.

    Tasks pre-aggregate before the shuffle, so frequent n-grams cause no skew. Partial counts are
    shuffled as arrays, one per slot (a range of the key space). The number of slots scales with the
    corpus, and each is stored as a contiguous run of rows sorted by key.
    """
    texts = docs.select(text_or_empty().alias("text"))
    min_slots = math.ceil(total_text_bytes(docs) * order / _BYTES_PER_SLOT)
    num_slots = max(min_slots, get_shuffle_partitions(docs.sparkSession))

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in arrays.chunks(batch["text"]))
        for buffered in batched(
            (ngram_keys(chunk, order) for chunk in chunks), _CHUNKS_PER_FLUSH
        ):
            for n, ngrams in enumerate(zip(*buffered), start=1):
                keys = np.concatenate([chunk_keys.values for chunk_keys in ngrams])
                yield _partition_counts(
                    n, *np.unique(keys, return_counts=True), num_slots
                )

    partial_counts = texts.mapInArrow(
        compute_partial_counts, "n int, slot long, keys array<long>, counts array<int>"
    )
    return materialize(
        partial_counts.groupBy("slot").applyInArrow(
            _merge_counts, "key long, n int, count long"
        )
    )


def _partition_counts(
    n: int, keys: np.ndarray, counts: np.ndarray, num_slots: int
) -> pa.RecordBatch:
    slot_ids = arrays.scale_to_range(keys, num_slots)
    bounds = arrays.run_bounds(slot_ids)
    return pa.record_batch(
        {
            "n": np.full(len(bounds) - 1, n, np.int32),
            "slot": slot_ids[bounds[:-1]],
            "keys": RaggedArray(keys.view(np.int64), bounds).to_lists(),
            "counts": RaggedArray(counts.astype(np.int32), bounds).to_lists(),
        }
    )


def _merge_counts(parts: pa.Table) -> pa.Table:
    keys, counts = (
        arrays.from_lists(parts[name].combine_chunks()) for name in ("keys", "counts")
    )
    sort_indices = np.argsort(keys.values.view(np.uint64))
    runs = RaggedArray(sort_indices, arrays.run_bounds(keys.values[sort_indices]))
    first_indices = sort_indices[runs.bounds[:-1]]
    return pa.table(
        {
            "key": keys.values[first_indices],
            "n": parts["n"].to_numpy()[keys.owners[first_indices]],
            "count": runs.totals(counts.values[sort_indices]),
        }
    )
