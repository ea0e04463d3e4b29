"""Mix sources by target weight into shards that are as random as a global shuffle.

Each source is a randomly ordered stream of whole documents, repeated up to its target and split
into blocks of equal word count. A tree of multivariate hypergeometric draws distributes these exact
block quotas across the shards. Each shard takes its own slice of a permutation of every source's
blocks and shuffles its rows locally.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    lit,
    row_number,
    xxhash64,
)

from orderloom.llm.frames import unpack_row, word_count
from orderloom.llm.tickets import (
    SHUFFLE_ORDER_COLUMNS,
    assign_shuffle_keys,
    with_documents,
)
from orderloom.operators.joins import join_null_safe
from orderloom.operators.ranking import running_totals
from orderloom.session import get_shuffle_partitions
from orderloom.sources.literals import create_literal_df
from orderloom.sources.scratch import materialize

Source = str | None
Weights = Mapping[Source, float]

MAX_SOURCES = 100_000

# NumPy samples from at most a billion items, so larger mixtures use larger blocks.
_MAX_BLOCKS = 900_000_000
_MIN_SHARDS = 8
_WORDS_PER_SHARD = 2_000_000


class Mixture(NamedTuple):
    """A mixed dataset and its sampling statistics.

    ``rows`` has one row each time a document is sampled, with its zero-based ``epoch``, ``shard``
    and ``slot``. ``ledger`` has every input row's ``doc_id``, ``source``, ``size`` in words, its
    source's ``source_size`` and ``target``, and the words sampled from it across epochs (``taken``).
    """

    rows: DataFrame
    ledger: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    *,
    total_words: int | None = None,
    max_epochs: int = 3,
    shards: int | None = None,
    block_words: int = 2_048,
    seed: int = 0,
) -> Mixture:
    """Sample ``total_words`` words (by default, the corpus size) from the sources by weight.

    ``weights`` is a mapping, or a function that builds one from the sorted sources. Null is a valid
    source and sorts last; sources without a weight are excluded. A source is exhausted before it
    repeats, and is used at most ``max_epochs`` times. Documents are never split, so a source misses
    its target by at most half a document. Rows with no words are skipped, and duplicate rows are
    sampled independently. The result is deterministic for the same rows and ``seed``.

    Defaults to one shard per two million words. Raises ``ValueError`` if there are more than
    :data:`MAX_SOURCES` sources.
    """
    spark = docs.sparkSession
    shuffle_keys_df = assign_shuffle_keys(
        docs, seed, doc_id=col("doc_id"), size=word_count()
    )
    sizes = _collect_source_sizes(shuffle_keys_df)
    requested_words = sum(sizes.values()) if total_words is None else total_words
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = capped_targets(sizes, weights, requested_words, max_epochs)

    target_words = sum(targets.values())
    block_words = max(block_words, math.ceil(target_words / _MAX_BLOCKS))
    shards = shards or max(_MIN_SHARDS, math.ceil(target_words / _WORDS_PER_SHARD))
    quotas = [math.ceil(target / block_words) for target in targets.values()]
    sources_df = broadcast(
        create_literal_df(
            spark,
            [
                (name, source_no, sizes[name], float(targets[name]))
                for source_no, name in enumerate(sizes)
            ],
            "source string, source_no int, source_size long, target double",
        )
    )

    offsets_df = running_totals(
        shuffle_keys_df.filter("size > 0"),
        ["source"],
        SHUFFLE_ORDER_COLUMNS,
        {"end": col("size")},
    )
    # Assign each document to the block that contains its midpoint.
    midpoint = col("epoch") * col("source_size") + col("end") - col("size") / 2
    blocks_df = (
        join_null_safe(offsets_df, sources_df, ["source"])
        .withColumn("epoch", explode(lit(list(range(max_epochs)))))
        .filter(midpoint < col("target"))
        .select(
            "source_no",
            floor(midpoint / block_words).alias("block"),
            "epoch",
            *SHUFFLE_ORDER_COLUMNS,
        )
    )
    sharded_df = blocks_df.join(
        _assign_blocks_to_shards(spark, quotas, shards, seed), ["source_no", "block"]
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64("draw", "epoch", "block"), *SHUFFLE_ORDER_COLUMNS
    )
    slot = (row_number().over(shard_window) - 1).cast("long")
    sampled_df = materialize(
        sharded_df.select("ticket", "row_key", "epoch", "shard", slot.alias("slot"))
    )

    position_cols = {name: col(name) for name in ("epoch", "shard", "slot")}
    sample_counts_df = shuffle_keys_df.join(
        sampled_df.groupBy("ticket").count(), "ticket", "left"
    )
    sampled_words = col("size") * coalesce("count", lit(0))
    return Mixture(
        rows=unpack_row(
            with_documents(sampled_df, docs, shuffle_keys_df), **position_cols
        ),
        ledger=join_null_safe(sample_counts_df, sources_df, ["source"]).select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
        ),
    )


def cyclic_weights(*pattern: float) -> Callable[[Sequence[Source]], Weights]:
    """Return a function that assigns weights by cycling ``pattern`` over the sorted sources."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def capped_targets(
    sizes: Mapping[Source, int], weights: Weights, total: int, max_epochs: int
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, capping sources at ``max_epochs`` and redistributing the excess."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    active_weights = {
        name: Fraction(weights[name]) for name in sizes if weights.get(name)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_words = Fraction(total)
    remaining_weight = sum(active_weights.values())
    for name in sorted(
        active_weights, key=lambda name: sizes[name] / active_weights[name]
    ):
        uncapped_target = remaining_words * active_weights[name] / remaining_weight
        targets[name] = min(uncapped_target, Fraction(max_epochs * sizes[name]))
        remaining_words = remaining_words - targets[name]
        remaining_weight = remaining_weight - active_weights[name]
    return targets


def shard_quotas(
    quotas: np.ndarray, shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts assigned to earlier shards and to this shard.

    Each node of a binary tree over the shards samples its left subtree's blocks without replacement,
    using its own seed. A shard evaluates only its path from the root, yet results are consistent
    across shards.
    """
    total_blocks = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low, high = 0, shards
    while high - low > 1:
        mid = (low + high) // 2
        left_capacity = total_blocks * mid // shards - total_blocks * low // shards
        rng = np.random.default_rng([seed % 2**64, low, high])
        left_quotas = rng.multivariate_hypergeometric(quotas, left_capacity)
        if shard < mid:
            quotas, high = left_quotas, mid
        else:
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
            low = mid
    return offsets, quotas


def _collect_source_sizes(shuffle_keys_df: DataFrame) -> dict[Source, int]:
    sizes = shuffle_keys_df.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1)
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"A mix takes at most {MAX_SOURCES} sources; group them first")
    return dict(sorted(sizes, key=lambda row: (row.source is None, row.source)))


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: list[int], shards: int, seed: int
) -> DataFrame:
    """Map each ``(source_no, block)`` to a ``shard``. Shards compute their blocks independently."""
    rng = np.random.default_rng(seed % 2**64)
    block_counts = np.array(quotas, np.int64)
    # An affine map permutes a source's blocks if its stride is coprime with the block count.
    shifts, strides = rng.integers(1, 2**31, (2, len(block_counts)))
    while (not_coprime := np.gcd(strides, np.maximum(block_counts, 1)) > 1).any():
        strides += not_coprime

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            offsets, shard_counts = shard_quotas(block_counts, shards, shard, seed)
            source = np.repeat(
                np.arange(len(shard_counts), dtype=np.int32), shard_counts
            )
            position = (
                np.arange(len(source))
                + (offsets + shard_counts - np.cumsum(shard_counts))[source]
            )
            block = (position * strides[source] + shifts[source]) % block_counts[source]
            columns = [source, block, np.full(len(source), shard, np.int32)]
            yield pa.record_batch(columns, ["source_no", "block", "shard"])

    num_partitions = min(shards, get_shuffle_partitions(spark))
    shard_ids_df = spark.range(shards if quotas else 0, numPartitions=num_partitions)
    return shard_ids_df.mapInArrow(
        assign_blocks, "source_no int, block long, shard int"
    )
