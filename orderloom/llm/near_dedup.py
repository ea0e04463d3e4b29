"""Near-duplicate document detection using one-permutation MinHash over word shingles."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from orderloom.llm.frames import (
    digest,
    doc_id_sort_key,
    map_texts,
    total_text_bytes,
    text_or_empty,
    unpack_row,
    pack_row,
)
from orderloom.llm.minhash import Shingling
from orderloom.llm.near_copies import find_later_duplicates
from orderloom.llm.stars import Similarity
from orderloom.operators.joins import lookup

_KEY = ["id_order", "digest"]


def document_similarity(shingle_words: int = 5, threshold: float = 0.8) -> Similarity:
    """Return word-shingle LSH settings that miss five in a million pairs at similarity 0.8."""
    return Similarity(
        Shingling("word", shingle_words), threshold, bands=40, band_size=6
    )


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = document_similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    A component is identified by its smallest id, and that document is kept. Texts without words
    never match. Null ids sort last, and duplicate rows get the same result.
    """

    def count_shingles(chunk: pa.Array) -> pa.Array:
        return pa.array(similarity.shingling.sets(chunk).lengths)

    items = _to_dedup_items(docs)
    shingle_counts = items.select(
        "place.*", map_texts(count_shingles, "long", "text").alias("n_shingles")
    )
    duplicates = find_later_duplicates(
        items, total_text_bytes(docs), similarity
    ).distinct()
    first_ids = duplicates.select(
        "place.id_order", "place.digest", col("first.doc_id").alias("first_id")
    )
    component_id = coalesce("first_id", "doc_id")
    return lookup(shingle_counts, first_ids, _KEY).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = document_similarity()
) -> DataFrame:
    """Keep one unchanged row per component found by :func:`find_near_duplicates`.

    This also holds for null or duplicate ids. Among rows with the same id and text, an arbitrary
    one is kept.
    """
    duplicates = find_later_duplicates(
        _to_dedup_items(docs), total_text_bytes(docs), similarity
    )
    duplicate_keys = duplicates.select("place.*").select(_KEY).distinct()
    keyed = docs.select(pack_row(), doc_id_sort_key(), digest(text_or_empty())).toDF(
        "row", *_KEY
    )
    return unpack_row(
        keyed.dropDuplicates(_KEY).join(duplicate_keys, _KEY, "left_anti")
    )


def _to_dedup_items(docs: DataFrame) -> DataFrame:
    sort_key = struct(
        doc_id_sort_key().alias("id_order"), digest("text").alias("digest"), "doc_id"
    )
    return docs.select("doc_id", text_or_empty().alias("text")).select(
        sort_key.alias("place"), "text"
    )
