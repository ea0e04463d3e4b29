"""Remove exact and near-duplicate lines from a corpus, such as menus, footers and licence notices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from orderloom.llm.frames import doc_id_sort_key, total_text_bytes, unpack_row, pack_row
from orderloom.llm.minhash import Shingling
from orderloom.llm.near_copies import find_later_duplicates
from orderloom.llm.stars import Similarity
from orderloom.operators.joins import lookup

# These LSH bands give 99.8% recall for pairs at similarity 0.8, and 99.99% at 0.85.
LINE_SIMILARITY = Similarity(
    Shingling("character", 5), threshold=0.8, bands=20, band_size=6
)


def remove_repeated_lines(
    docs: DataFrame, similarity: Similarity = LINE_SIMILARITY
) -> DataFrame:
    """Deduplicate lines in ``text``, adding the original ``n_lines`` and ``n_removed_lines``.

    Lines are split on line feeds. Only the first line in each connected component of similar lines
    is kept, ordered by ``doc_id`` (nulls last) and then by position. Blank lines are always kept,
    and no rows are dropped. A null text stays null and has zero lines, and a text with all its
    lines removed becomes empty. Rows with the same ID and text count as one document and get the
    same result; different texts with the same ID are ordered by hash.
    """
    join_keys = ["id_order", "version"]
    keyed_df = docs.select(pack_row(), doc_id_sort_key(), xxhash64("text")).toDF(
        "row", *join_keys
    )
    all_lines = split("row.text", "\n")
    lines_df = keyed_df.select(
        *join_keys, posexplode(all_lines).alias("line_no", "text")
    )
    indexed_lines_df = lines_df.select(
        struct(*join_keys, "line_no").alias("place"), "text"
    )
    duplicates_df = (
        find_later_duplicates(indexed_lines_df, total_text_bytes(docs), similarity)
        .select("place.*")
        .groupBy(*join_keys)
        .agg(collect_set("line_no").alias("removed"))
    )

    joined_df = lookup(keyed_df, duplicates_df, join_keys).withColumn(
        "lines", all_lines
    )
    retained_idx = array_except(sequence(lit(0), size("lines") - 1), "removed")
    cleaned_text = array_join(
        transform(retained_idx, lambda line_no: col("lines")[line_no]), "\n"
    )
    return unpack_row(
        joined_df,
        text=when(col("removed").isNull(), col("row.text")).otherwise(cleaned_text),
        n_lines=when(col("row.text").isNull(), 0).otherwise(size("lines")).cast("long"),
        n_removed_lines=coalesce(array_size("removed"), lit(0)).cast("long"),
    )
