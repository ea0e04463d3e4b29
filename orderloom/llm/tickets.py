"""Lightweight document keys for ranking a corpus without shuffling its text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    first,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from orderloom.llm.frames import pack_row
from orderloom.operators.joins import lookup
from orderloom.sources.scratch import materialize

# Sort keys for a seeded random total order. ``ticket`` only breaks ties between identical rows.
SHUFFLE_ORDER_COLUMNS = ("draw", "row_key", "ticket")


def assign_shuffle_keys(docs: DataFrame, seed: int, **measures: Column) -> DataFrame:
    """Materialize ``source``, :data:`SHUFFLE_ORDER_COLUMNS` and ``measures`` for each input row.

    ``draw`` is a hash of ``seed``, ``doc_id`` and ``text``, so it is stable across task retries and
    repartitioning, and it spreads duplicate texts across the sort order.
    """
    shuffle_keys = docs.select(
        "source",
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        _row_key(docs),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return materialize(shuffle_keys.withColumn("ticket", monotonically_increasing_id()))


def with_documents(
    assignments: DataFrame, docs: DataFrame, shuffle_keys: DataFrame
) -> DataFrame:
    """Join rows derived from ``shuffle_keys`` back to their documents, as the struct ``row``."""
    keyed = docs.select(pack_row(), _row_key(docs))
    if not shuffle_keys.groupBy("row_key").count().filter(col("count") > 1).isEmpty():
        keyed = keyed.groupBy("row_key").agg(first("row").alias("row"))
    return lookup(assignments, keyed, "row_key", "inner")


def _row_key(docs: DataFrame) -> Column:
    """Build a 128-bit hash of all columns, including null flags because xxhash64 skips nulls."""
    columns = [col("`" + name.replace("`", "``") + "`") for name in docs.columns]
    hash_inputs = [
        expr for column in columns for expr in (column.isNull(), column.cast("string"))
    ]
    hashes = (xxhash64(lit(half), *hash_inputs).alias(half) for half in ("high", "low"))
    return struct(*hashes).alias("row_key")
