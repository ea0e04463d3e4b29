"""Prefix filtering (Bayardo, Ma and Srikant, 2007) for candidate sets too large for one task.

When all shingle sets use the same sort order, near duplicates must share a shingle in the first
``1 - threshold`` fraction of their sets. Sorting rarest first puts page-specific content in the
prefix, so pages that only share a template are not paired.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from orderloom.llm import arrays
from orderloom.llm.frames import map_texts, with_struct_fields
from orderloom.llm.stars import Similarity
from orderloom.operators.joins import lookup
from orderloom.sources.scratch import materialize

# Any shingle order finds the same matches, so approximate frequencies from hashed counters suffice.
_FREQUENCY_CELLS = 2**18


def possible_links(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return candidate edges from ``centre`` to ``handle`` covering all cross-component matches.

    ``texts`` is a materialized table of texts with their ``handle`` and current component,
    ``group``. In each rare shingle's bucket, only texts outside the largest component are centres.
    """
    postings = _build_prefix_index(texts, similarity)
    sizes_by_shingle = postings.groupBy("shingle", "group").count().groupBy("shingle")
    largest = F.max(struct("count", "group"))["group"].alias("largest")
    shared_shingles = sizes_by_shingle.agg(largest, count("*").alias("groups")).filter(
        "groups > 1"
    )
    postings = lookup(postings, shared_shingles, "shingle", "inner")
    postings = materialize(
        postings.withColumn("is_centre", col("group") != col("largest"))
    )

    # The smaller of two near duplicates has enough remaining shingles to match a text of its own
    # size, so the join skips pairs in which neither text does.
    can_be_smaller = similarity.is_reached(col("left"), col("size"), col("size"))
    join_flags = when(can_be_smaller, lit([True, False])).otherwise(lit([True]))
    centre = struct("handle", "group", "size", "left").alias("centre")
    centres = postings.filter("is_centre").select(
        "shingle", can_be_smaller.alias("centre_leads"), centre
    )
    members = postings.withColumn("centre_leads", explode(join_flags))
    max_overlap = least("left", "centre.left")
    return (
        lookup(members, centres, ["shingle", "centre_leads"], "inner")
        .filter(~col("is_centre") | (col("centre.group") < col("group")))
        .filter(similarity.is_reached(max_overlap, col("size"), col("centre.size")))
        .select(col("centre.handle").alias("centre"), "handle")
        .distinct()
    )


def _build_prefix_index(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Materialize an inverted index with one row per text and prefix ``shingle``.

    ``size`` is the shingle set's size, and ``left`` counts the shingles from this position onward.
    """
    shingling = similarity.shingling

    def count_shingle_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_FREQUENCY_CELLS, np.int64)
        for chunk in (
            text_chunk
            for batch in batches
            for text_chunk in arrays.chunks(batch["text"])
        ):
            shingles, occurrences = np.unique(
                shingling.sets(chunk).values, return_counts=True
            )
            np.add.at(
                counts,
                arrays.scale_to_range(shingles, _FREQUENCY_CELLS),
                occurrences - 1,
            )
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "repeats": counts[nonzero_cells]})

    partial_counts = texts.select("text").mapInArrow(
        count_shingle_repeats, "cell long, repeats long"
    )
    cells, totals = partial_counts.groupBy("cell").sum("repeats").toArrow().columns
    frequencies = texts.sparkSession.sparkContext.broadcast(
        np.bincount(cells.to_numpy(), totals.to_numpy(), _FREQUENCY_CELLS)
    )

    def extract_prefixes(chunk: pa.Array) -> pa.Array:
        shingle_sets, prefixes = shingling.sets(chunk), []
        for shingles in shingle_sets.rows():
            shingle_frequencies = frequencies.value[
                arrays.scale_to_range(shingles, _FREQUENCY_CELLS)
            ]
            prefix_length = (
                len(shingles) - int(similarity.threshold * len(shingles)) + 1
            )
            prefixes.append(
                shingles[
                    shingle_frequencies.argsort(kind="stable")[:prefix_length]
                ].view(np.int64)
            )
        columns = [shingle_sets.lengths, pa.array(prefixes, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(columns, ["size", "prefix"])

    with_prefixes = with_struct_fields(
        texts, map_texts(extract_prefixes, "size long, prefix array<long>", "text")
    )
    postings = with_prefixes.select(
        "handle", "group", "size", posexplode("prefix").alias("at", "shingle")
    )
    return materialize(postings.withColumn("left", col("size") - col("at")))
