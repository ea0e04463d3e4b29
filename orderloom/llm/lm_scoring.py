"""Score texts with an n-gram model backed by a broadcast log-frequency Bloom filter."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    expr,
    lit,
    size,
    struct,
)

from orderloom.llm import arrays, bloom
from orderloom.llm.arrays import RaggedArray
from orderloom.llm.frames import (
    digest,
    text_or_empty,
    unpack_row,
    pack_row,
    with_struct_fields,
)
from orderloom.llm.ngram_counts import count_ngrams, ngram_keys, lag_values
from orderloom.operators.joins import lookup

_SCORE_FIELDS = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}
_BYTES_PER_WORD = 16


class ExactCounts(NamedTuple):
    """Sorted keys and their counts."""

    keys: np.ndarray
    counts: np.ndarray

    def of(self, query_keys: np.ndarray) -> np.ndarray:
        """Return the count for each key, or 0 if the key is missing."""
        if not len(self.keys):
            return np.zeros(len(query_keys), np.int64)
        indices = np.minimum(np.searchsorted(self.keys, query_keys), len(self.keys) - 1)
        return np.where(
            self.keys[indices] == query_keys, self.counts[indices].astype(np.int64), 0
        )


class NgramModel(NamedTuple):
    """A model trained on ``texts`` texts with ``tokens`` total and ``vocabulary`` distinct tokens.

    N-grams at count level ``floor`` or above are stored in the Bloom filter's ``cells``, and the
    unigrams among them are also broadcast with exact counts in ``words``. Rarer n-grams that do not
    fit in the broadcast are stored in the ``overflow`` table. ``novelty`` holds, for each order,
    the Good-Turing estimate of the probability that the next n-gram is unseen.
    """

    texts: int
    tokens: int
    vocabulary: int
    novelty: tuple[float, ...]
    floor: int
    cells: Broadcast
    words: Broadcast
    overflow: DataFrame | None


def train_ngram_model(
    docs: DataFrame, order: int = 2, broadcast_bytes: int = 192 * 2**20
) -> NgramModel:
    """Count all n-grams of up to ``order`` tokens in the corpus and build the Bloom filter.

    The filter grows with the corpus until the broadcast reaches ``broadcast_bytes``. Beyond that,
    it holds the most frequent n-grams and the rest are joined at scoring time, so none are dropped.
    """
    counts_df = count_ngrams(docs, order)
    histogram, num_tokens = _count_level_histogram(counts_df, order)
    entry_counts = np.cumsum((histogram.sum(axis=0) * np.arange(bloom.LEVELS))[::-1])[
        ::-1
    ]
    required_bytes = (
        8 * bloom.required_cells(entry_counts)
        + _BYTES_PER_WORD * np.cumsum(histogram[0, ::-1])[::-1]
    )
    min_level = 1 + int(np.count_nonzero(required_bytes[1:-1] > broadcast_bytes))

    in_broadcast = col("count") >= bloom.min_count_for_level(min_level)
    num_cells = int(bloom.required_cells(entry_counts[min_level]))
    sc = docs.sparkSession.sparkContext
    return NgramModel(
        texts=docs.count(),
        tokens=num_tokens,
        vocabulary=int(histogram[0].sum()),
        novelty=tuple((histogram[:, 1] + 1) / (num_tokens + 1)),
        floor=min_level,
        cells=sc.broadcast(
            _build_filter_cells(counts_df.filter(in_broadcast), num_cells)
        ),
        words=sc.broadcast(_word_counts(counts_df.filter(in_broadcast))),
        overflow=counts_df.filter(~in_broadcast).drop("n") if min_level > 1 else None,
    )


def score_texts(
    docs: DataFrame, model: NgramModel, prior: float = 1_000.0
) -> DataFrame:
    """Replace each row's ``text`` with its scores, expressed as base-10 log probabilities.

    ``score`` interpolates each order's relative frequency with the lower-order estimate. The weight
    of the higher order is at most ``1 - novelty``, and half that for a history seen ``prior``
    times. ``base_score`` is the add-half smoothed unigram probability from exact counts, and
    ``n_known`` is how many of the ``n_tokens`` occurred in training.

    A null or empty text consists of just the end token. If the model was trained on no texts, every
    score is 0. Duplicate rows are each counted in training and get identical scores.
    """
    overflow_df, model = model.overflow, model._replace(overflow=None)

    def score(texts: pa.Array, rare_entries: pa.Array) -> pa.Array:
        scores = []
        for chunk in arrays.chunks(texts):
            entries = rare_entries[: len(chunk)].flatten()
            rare_entries = rare_entries[len(chunk) :]
            keys, first_idx = np.unique(
                entries.field("key").to_numpy().view(np.uint64), True
            )
            rare_counts = ExactCounts(
                keys, entries.field("count").to_numpy()[first_idx]
            )
            scores.append(
                _score_ngrams(
                    ngram_keys(chunk, len(model.novelty)), model, rare_counts, prior
                )
            )
        return pa.concat_arrays(scores)

    texts_df = docs.select(pack_row(), text_or_empty().alias("text"))
    if overflow_df is None:
        texts_df = texts_df.withColumn(
            "rare", lit(None).cast("array<struct<key: long, count: long>>")
        )
    else:
        keyed_df = texts_df.withColumn("digest", digest("text"))
        texts_df = lookup(
            keyed_df,
            _lookup_rare_counts(keyed_df.drop("row"), model, overflow_df),
            "digest",
        )
    return_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _SCORE_FIELDS.items()
    )
    scored_df = with_struct_fields(
        texts_df, arrow_udf(score, return_schema)("text", "rare")
    )
    return unpack_row(scored_df, **{name: col(name) for name in _SCORE_FIELDS}).drop(
        "text"
    )


def _score_ngrams(
    ngrams: list[RaggedArray], model: NgramModel, rare_counts: ExactCounts, prior: float
) -> pa.Array:
    def lookup_levels(keys: np.ndarray, max_levels: np.ndarray) -> np.ndarray:
        filter_levels = bloom.CountFilter(model.cells.value).levels(keys, max_levels)
        overflow_levels = np.minimum(bloom.quantise(rare_counts.of(keys)), max_levels)
        return np.where(filter_levels >= model.floor, filter_levels, overflow_levels)

    tokens = ngrams[0]
    smoothed_total = model.tokens + 0.5 * (model.vocabulary + 1)
    words, inverse_idx = np.unique(tokens.values, return_inverse=True)
    exact_counts = (ExactCounts(*model.words.value).of(words) + rare_counts.of(words))[
        inverse_idx
    ]
    levels = lookup_levels(words, np.full(len(words), bloom.LEVELS - 1))[inverse_idx]
    probability = (bloom.LEVEL_COUNTS[levels] + 0.5) / smoothed_total
    for keys, unseen_prob in zip(ngrams[1:], model.novelty[1:]):
        history_levels = lag_values(
            RaggedArray(levels, tokens.bounds), bloom.quantise(model.texts)
        )
        # An n-gram is never more frequent than its parts; this cap saves probes and avoids most false positives.
        levels = lookup_levels(keys.values, np.minimum(levels, history_levels))
        count = bloom.LEVEL_COUNTS[levels]
        history_count = bloom.LEVEL_COUNTS[history_levels]
        probability += (
            (1 - unseen_prob)
            * (count - history_count * probability)
            / (history_count + prior)
        )
    columns = [
        tokens.lengths,
        tokens.totals(exact_counts > 0),
        tokens.totals(np.log10((exact_counts + 0.5) / smoothed_total)),
        tokens.totals(np.log10(probability)),
    ]
    return pa.StructArray.from_arrays(columns, list(_SCORE_FIELDS))


def _lookup_rare_counts(
    texts_df: DataFrame, model: NgramModel, overflow_df: DataFrame
) -> DataFrame:
    """Return the ``overflow_df`` entries needed to score each text, keyed by ``digest``."""

    def list_missing_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        word_counts = ExactCounts(*model.words.value)
        count_filter = bloom.CountFilter(model.cells.value)
        for batch in batches:
            digests = batch["digest"]
            for chunk in arrays.chunks(batch["text"]):
                for n, (keys, bounds) in enumerate(
                    ngram_keys(chunk, len(model.novelty)), start=1
                ):
                    if n == 1:
                        is_missing = word_counts.of(keys) == 0
                    else:
                        is_missing = (
                            count_filter.levels(keys, np.full(len(keys), model.floor))
                            < model.floor
                        )
                    text_digests = digests.take(
                        RaggedArray(keys, bounds).owners[is_missing]
                    )
                    yield pa.record_batch(
                        {"digest": text_digests, "key": keys[is_missing].view(np.int64)}
                    )
                digests = digests[len(chunk) :]

    missing_keys_df = texts_df.mapInArrow(list_missing_keys, "digest binary, key long")
    matched_df = lookup(missing_keys_df, overflow_df, "key", "inner")
    return matched_df.groupBy("digest").agg(
        collect_set(struct("key", "count")).alias("rare")
    )


def _count_level_histogram(counts_df: DataFrame, order: int) -> tuple[np.ndarray, int]:
    """Return the number of distinct n-grams per order and count level, and the total token count."""
    thresholds = array(
        *(lit(bloom.min_count_for_level(i)) for i in range(1, bloom.LEVELS))
    )
    level = size(F.filter(thresholds, lambda threshold: threshold <= col("count")))
    by_count_df = counts_df.groupBy("n", "count").agg(F.count("*").alias("kinds"))
    by_level_df = by_count_df.groupBy("n", level).agg(
        F.sum("kinds"), expr("sum(kinds * count)")
    )
    histograms = np.zeros((2, order, bloom.LEVELS), np.int64)
    for n, level_idx, *totals in by_level_df.collect():
        histograms[:, n - 1, level_idx] = totals
    return histograms[0], int(histograms[1, 0].sum())


def _build_filter_cells(counts_df: DataFrame, num_cells: int) -> np.ndarray:
    """Build one Bloom filter segment per run of adjacent keys and merge them on the driver."""

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            levels = bloom.quantise(batch["count"].to_numpy())
            starts, segments = zip(
                *bloom.build_filter_segments(keys.view(np.uint64), levels, num_cells)
            )
            yield pa.record_batch(
                {"start": starts, "cells": [segment.tobytes() for segment in segments]}
            )

    cells = np.zeros(num_cells, np.uint64)
    segment_table = (
        counts_df.select("key", "count")
        .mapInArrow(build_segments, "start long, cells binary")
        .toArrow()
    )
    for start, segment_bytes in zip(
        segment_table["start"].to_pylist(), segment_table["cells"]
    ):
        segment = np.frombuffer(segment_bytes.as_buffer(), np.uint64)
        cells[start : start + len(segment)] |= segment
    return cells


def _word_counts(counts_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    unigrams = counts_df.filter("n = 1").select("key", "count").toArrow()
    count_dtype = np.min_scalar_type(pc.max(unigrams["count"]).as_py() or 0)
    keys = np.empty(len(unigrams), np.uint64)
    totals = np.empty(len(unigrams), count_dtype)
    offset = 0
    for batch in unigrams.to_batches():
        batch_slice = slice(offset, offset + len(batch))
        offset = offset + len(batch)
        keys[batch_slice], totals[batch_slice] = (
            batch["key"].to_numpy(),
            batch["count"].to_numpy(),
        )
    del unigrams
    totals = totals[keys.argsort()]
    keys.sort()
    return keys, totals
