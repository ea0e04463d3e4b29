"""Near-duplicate clustering with MinHash LSH, shared by document and line deduplication.

1. Texts whose signatures match on a band share an LSH bucket.
2. Instead of all pairs, each bucket yields a star graph of candidate edges, from its most central
   text to the others.
3. Each edge is verified on the full shingle sets. A leaf that does not match the centre is also
   compared with the other leaves of its star, so no match within a bucket is missed.
4. Union-find merges the verified edges into connected components.
5. A star too large for one task is verified in partitions. Leaves that remain outside its largest
   component are then replicated to every partition. If there are too many to replicate, prefix
   filtering finds the cross-partition edges instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    shiftleft,
    size,
    struct,
    when,
)

from orderloom.llm.buckets import SHORT_HASH_BITS, short_text_hash, find_shared_buckets
from orderloom.llm.frames import digest, has_word
from orderloom.llm.rare_shingles import possible_links
from orderloom.llm.stars import Similarity, find_verified_edges, find_oversized_stars
from orderloom.llm.union_find import union_find
from orderloom.operators.joins import flag_probable_matches, hot_keys, lookup
from orderloom.sources.scratch import materialize, materialize_and_count


def find_later_duplicates(
    items: DataFrame, text_bytes: int, similarity: Similarity
) -> DataFrame:
    """Return each later exact or near duplicate's ``place`` and its component's ``first`` place.

    Each item has a ``text`` and a sort key, ``place``. Matches are transitive, so a chain of near
    duplicates forms one component. Texts without words are excluded. ``text_bytes`` is the
    approximate total size of the texts.
    """
    shingling, _, bands, band_size = similarity
    members = materialize(
        find_shared_buckets(items, text_bytes, shingling, bands, band_size)
    )
    # A second pass materializes each member's sort key, plus the text of near-duplicate candidates.
    hashed = items.select("place", "text", short_text_hash("text"))
    probable_members = flag_probable_matches(
        hashed, members.select("handle"), "is_member"
    ).filter("is_member")
    candidates = members.filter(size("buckets") > 0).select("handle")
    flagged = flag_probable_matches(
        probable_members.filter(has_word("text")), candidates, "is_candidate"
    )
    candidate_columns = {
        "handle": col("handle"),
        "bytes": octet_length("text"),
        "text": col("text"),
    }
    member_rows = materialize(
        flagged.select(
            "place",
            digest("text").alias("digest"),
            *(
                when(col("is_candidate"), value).alias(name)
                for name, value in candidate_columns.items()
            ),
        )
    )
    roots = _find_component_roots(
        members, member_rows.filter(col("handle").isNotNull()), similarity
    )

    with_roots = lookup(
        member_rows.select("place", "digest"), roots.toDF("digest", "root"), "digest"
    )
    components = materialize(
        with_roots.select("place", coalesce("root", "digest").alias("group"))
    )
    first_occurrences = components.groupBy("group").agg(F.min("place").alias("first"))
    return (
        lookup(components, first_occurrences, "group", "inner")
        .filter("place <> first")
        .drop("group")
    )


def _find_component_roots(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Map each non-root digest to the smallest digest in its near-duplicate component."""
    # Centre each star on the text that shares the most buckets, as the others tend to be variants
    # of it. Break ties by short hash.
    bucket_count = least(size("buckets"), lit(2 ** (63 - SHORT_HASH_BITS) - 1)).cast(
        "long"
    )
    priority = shiftleft(bucket_count, SHORT_HASH_BITS) + col("handle")
    memberships = members.select(
        "handle", priority.alias("claim"), explode("buckets").alias("bucket")
    )
    centres = memberships.groupBy("bucket").agg(
        (F.max("claim") % 2**SHORT_HASH_BITS).alias("centre")
    )
    hot_buckets = hot_keys(memberships, "bucket")
    stars = lookup(memberships, centres, "bucket", "inner", hot_buckets).filter(
        "handle <> centre"
    )
    edges = materialize(stars.select("centre", "handle").distinct())
    oversized_stars = find_oversized_stars(edges, texts, similarity)
    roots = union_find(find_verified_edges(edges, oversized_stars, texts, similarity))
    if oversized_stars.isEmpty():
        return roots

    edges = lookup(edges, oversized_stars, "centre", "left_semi")
    leaves = _leaves_with_groups(edges, texts, roots)
    outlier_edges, outlier_count = materialize_and_count(
        _edges_outside_largest_group(edges, leaves)
    )
    if outlier_count == 0:
        return roots

    # If a star's outliers fit in one partition, replicating them at most doubles the work of each.
    fallback_stars = find_oversized_stars(outlier_edges, leaves, similarity)
    replicated_edges = lookup(outlier_edges, fallback_stars, "centre", "left_anti")
    edges_to_recheck = lookup(
        edges, replicated_edges.select("centre").distinct(), "centre", "left_semi"
    )
    base_edges = edges_to_recheck.join(
        replicated_edges, ["centre", "handle"], "left_anti"
    )
    verified = roots.union(
        find_verified_edges(
            materialize(base_edges),
            oversized_stars,
            leaves,
            similarity,
            replicated_edges,
        )
    )
    if not fallback_stars.isEmpty():
        fallback_edges = lookup(edges, fallback_stars, "centre", "left_semi")
        fallback_texts = materialize(leaves.join(fallback_edges, "handle", "left_semi"))
        edges = materialize(possible_links(fallback_texts, similarity))
        oversized_stars = find_oversized_stars(edges, fallback_texts, similarity)
        verified = verified.union(
            find_verified_edges(edges, oversized_stars, fallback_texts, similarity)
        )
    return union_find(verified)


def _leaves_with_groups(
    edges: DataFrame, texts: DataFrame, roots: DataFrame
) -> DataFrame:
    """Materialize the leaf texts of ``edges``, with their current component as ``group``."""
    leaf_texts = texts.join(edges, "handle", "left_semi")
    leaves = leaf_texts.select(
        "handle", "bytes", "text", col("digest").alias("node")
    ).distinct()
    with_roots = leaves.join(roots, "node", "left")
    return materialize(with_roots.withColumn("group", coalesce("root", "node")))


def _edges_outside_largest_group(edges: DataFrame, leaves: DataFrame) -> DataFrame:
    """Return edges to leaves outside their star's largest component.

    Every missed match involves at least one such leaf.
    """
    memberships = edges.join(leaves.select("handle", "group"), "handle")
    sizes_by_star = memberships.groupBy("centre", "group").count().groupBy("centre")
    largest = sizes_by_star.agg(
        F.max(struct("count", "group"))["group"].alias("largest")
    )
    outlier_edges = lookup(memberships, largest, "centre", "inner").filter(
        col("group") != col("largest")
    )
    return outlier_edges.select("centre", "handle").distinct()
