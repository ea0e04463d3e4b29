"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import col, hll_sketch_agg, when, xxhash64

# 2 ** 14 registers give a standard error of about 0.8% in at most 16 KB per group.
_LOG2_REGISTERS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch.

    Values are hashed first because Spark's sketch would skip empty strings.
    """
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _LOG2_REGISTERS
    )
