"""Split a corpus into shards of equal row counts, stratified by source."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from orderloom.llm.frames import unpack_row
from orderloom.llm.tickets import (
    SHUFFLE_ORDER_COLUMNS,
    assign_shuffle_keys,
    with_documents,
)
from orderloom.operators.joins import lookup_null_safe
from orderloom.operators.ranking import running_totals


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive position within it, ``slot``, both zero-based.

    Each source is shuffled, and its ``r``-th of ``n`` rows gets the fraction ``(r - 1/2) / n``.
    Sorting by this fraction interleaves the sources evenly, so any contiguous range holds each
    source's share to within a few rows. The sorted rows are split into shards whose row counts
    differ by at most one. Both rankings are distributed, regardless of source size.

    Null is treated as its own source, and ties are broken by source. Duplicate rows each get their
    own slot. With fewer rows than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    shuffle_keys = assign_shuffle_keys(docs, seed)
    total_rows = max(shuffle_keys.count(), 1)
    ranked = running_totals(
        shuffle_keys, ["source"], SHUFFLE_ORDER_COLUMNS, {"rank": lit(1)}
    )
    fractions = lookup_null_safe(
        ranked, shuffle_keys.groupBy("source").count(), "source"
    ).select(
        "row_key", "source", ((col("rank") - 0.5) / col("count")).alias("fraction")
    )
    assignments = (
        running_totals(fractions, [], ["fraction", "source"], {"place": lit(1)})
        .withColumn("shard", expr(f"(place - 1) * {num_shards} div {total_rows}"))
        .withColumn(
            "slot",
            expr(
                f"place - 1 - (shard * {total_rows} + {num_shards - 1}) div {num_shards}"
            ),
        )
    )
    return unpack_row(
        with_documents(assignments, docs, shuffle_keys),
        shard=col("shard").cast("int"),
        slot=col("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one Parquet file per ``shard``, sorted by ``slot``, to a new directory."""
    sorted_docs = sharded.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_docs.write.partitionBy("shard").parquet(path)
