"""Verify the candidate edges of star graphs using Jaccard similarity on full shingle sets."""

from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
)

from orderloom.llm import arrays
from orderloom.llm.frames import digest
from orderloom.llm.minhash import Shingling
from orderloom.operators.joins import lookup
from orderloom.sources.scratch import materialize

# Target number of shingles per partition of a star. Each text also adds a fixed overhead.
_SHINGLES_PER_PART = 4_000_000
_SHINGLES_PER_TEXT = 256
_BYTES_PER_SHINGLE = {"character": 1, "word": 4}
_MILLION = 1_000_000


class Similarity(NamedTuple):
    """Shingling, Jaccard threshold and LSH banding settings for near-duplicate detection.

    A pair with Jaccard similarity ``j`` is missed with probability ``(1 - j**band_size)**bands``.
    """

    shingling: Shingling
    threshold: float
    bands: int
    band_size: int

    def is_reached(self, overlap, size, other_size):
        """Check whether two sets sharing ``overlap`` shingles meet the Jaccard threshold.

        Accepts scalars, arrays or columns. The threshold is rounded to six decimal places, and the
        comparison uses integer arithmetic.
        """
        return overlap * _MILLION >= (size + other_size - overlap) * round(
            self.threshold * _MILLION
        )


def find_oversized_stars(
    edges: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Materialize the ``centre`` and partition count, ``parts``, of each star that must be split.

    ``edges`` pairs a centre's short hash with a leaf's, ``handle``. ``texts`` provides the text
    size in ``bytes`` for each hash.
    """
    edges_with_sizes = edges.join(texts.select("handle", "bytes").distinct(), "handle")
    estimated_shingles = expr(
        f"bytes div {_BYTES_PER_SHINGLE[similarity.shingling.unit]}"
    )
    num_partitions = ceil(
        F.sum(estimated_shingles + _SHINGLES_PER_TEXT) / _SHINGLES_PER_PART
    ).alias("parts")
    return materialize(
        edges_with_sizes.groupBy("centre").agg(num_partitions).filter("parts > 1")
    )


def find_verified_edges(
    edges: DataFrame,
    oversized_stars: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    replicated_edges: DataFrame | None = None,
) -> DataFrame:
    """Return digest pairs that connect all near duplicates within each partition of each star.

    The leaves of ``oversized_stars`` are hash-partitioned, and the centre is copied to every
    partition. ``replicated_edges`` are extra edges of those stars, whose leaves are also copied to
    every partition.
    """

    def verify_stars(stars: pa.Array) -> pa.Array:
        members, endpoints, edge_counts, offset = stars.flatten(), [], [], 0
        chunks = arrays.chunks(members.field("text"))
        shingle_sets = (
            shingles
            for chunk in chunks
            for shingles in similarity.shingling.sets(chunk).rows()
        )
        for size in stars.value_lengths().to_pylist():
            forest_edges = list(
                _star_spanning_forest(list(islice(shingle_sets, size)), similarity)
            )
            endpoints += [(offset + src, offset + dst) for src, dst in forest_edges]
            edge_counts.append(len(forest_edges))
            offset += size
        endpoint_digests = map(
            members.field("digest").take, np.array(endpoints, np.int64).reshape(-1, 2).T
        )
        pairs = pa.StructArray.from_arrays(list(endpoint_digests), ["one", "other"])
        return arrays.RaggedArray(
            pairs, arrays.bounds_from_lengths(edge_counts)
        ).to_lists()

    partition_id = pmod("handle", coalesce("parts", lit(1))).alias("part")
    leaves = lookup(edges, oversized_stars, "centre").select(
        "centre", partition_id, "handle"
    )
    if replicated_edges is not None:
        all_partitions = explode(sequence(lit(0), col("parts") - 1))
        leaves = leaves.union(
            replicated_edges.join(oversized_stars, "centre").select(
                "centre", all_partitions, "handle"
            )
        )
    centres = (
        leaves.select("centre", "part").distinct().withColumn("handle", col("centre"))
    )
    # Short hash collisions are rare, so a handle almost always maps to one distinct text.
    texts_by_hash = texts.groupBy("handle").agg(collect_set("text").alias("texts"))
    member_texts = (
        leaves.union(centres)
        .join(texts_by_hash, "handle")
        .withColumn("text", explode("texts"))
    )
    member = struct(
        col("handle") == col("centre"), digest("text").alias("digest"), "text"
    )
    members_centre_last = sort_array(collect_list(member)).alias("star")
    verify_udf = arrow_udf(verify_stars, "array<struct<one: binary, other: binary>>")
    return (
        member_texts.groupBy("centre", "part")
        .agg(members_centre_last)
        .select(inline(verify_udf("star")))
    )


def _star_spanning_forest(
    shingle_sets: Sequence[np.ndarray], similarity: Similarity
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges for the near duplicates among sorted sets, with the centre last.

    A leaf that does not match the centre may still match another leaf. Compact bitmasks give an
    upper bound on its overlap with each leaf outside its component, pruning most exact comparisons.
    """
    *leaves, centre = shingle_sets
    sizes = np.array([len(leaf) for leaf in leaves])
    shingles = np.concatenate(leaves)
    positions = centre.searchsorted(shingles)
    in_centre = centre.take(positions, mode="clip") == shingles
    centre_overlaps = np.add.reduceat(in_centre, sizes.cumsum() - sizes, dtype=np.int64)
    matches = similarity.is_reached(centre_overlaps, sizes, len(centre))
    yield from ((leaf, len(leaves)) for leaf in matches.nonzero()[0])
    if len(leaves) == 1 or matches.all():
        return

    masks, shared_counts = _shared_shingle_masks(shingles, sizes)
    collisions = shared_counts - np.bitwise_count(masks).sum(axis=1, dtype=np.int64)
    leaf_ids = np.arange(len(leaves))
    components = np.where(matches, -1, leaf_ids)
    is_candidate = similarity.is_reached(shared_counts, sizes, shared_counts)
    for leaf in leaf_ids[is_candidate & ~matches]:
        is_candidate[leaf] = False
        candidates = leaf_ids[is_candidate & (components != components[leaf])]
        max_overlap = np.bitwise_count(masks[candidates] & masks[leaf]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap += np.minimum(collisions[candidates], collisions[leaf])
        for other in candidates[
            similarity.is_reached(max_overlap, sizes[candidates], sizes[leaf])
        ]:
            if components[other] == components[leaf]:
                continue
            overlap = len(
                np.intersect1d(leaves[leaf], leaves[other], assume_unique=True)
            )
            if similarity.is_reached(overlap, sizes[leaf], sizes[other]):
                components[components == components[other]] = components[leaf]
                yield leaf, other


def _shared_shingle_masks(
    shingles: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each set, a bitmask and a count of the shingles it shares with any other set.

    The most frequent shingles each get a dedicated bit in the lower half of the mask. The rest map
    to the upper half, where they may collide.
    """
    _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = counts[codes] > 1
    ranks = np.argsort(-counts, kind="stable").argsort()[codes[is_shared]]
    set_ids = np.arange(len(sizes)).repeat(sizes)[is_shared]
    half_width = 32 * (len(shingles) // len(sizes) // 8 + 1)
    bit_matrix = np.zeros((len(sizes), 2 * half_width), bool)
    bit_matrix[
        set_ids, np.where(ranks < half_width, ranks, half_width + ranks % half_width)
    ] = True
    return np.packbits(bit_matrix, axis=1).view(np.uint64), np.bincount(
        set_ids, minlength=len(sizes)
    )
