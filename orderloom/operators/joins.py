"""Skew-tolerant many-to-one joins.

Spark broadcasts the lookup table if its measured size is small. Otherwise the rows of a hot key are
spread across tasks, by adaptive query execution (AQE) if the session allows it or else by salting.
In both cases a lookup is lazy, and no part of its input is computed twice.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from orderloom.session import needs_salting, get_shuffle_partitions
from orderloom.sources.origins import read_origin_columns

_KEY_HASH = "_key_hash"
_SALT = "_salt"
_ROWS_PER_SALT = 1_000_000
# Any key beyond this limit holds under 0.01% of the rows, and is joined without salting.
_MAX_SALTED_KEYS = 10_000
_BITMAP_WORD_BITS = 20


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str | Sequence[str],
    how: str = "left",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``table`` with one or a few rows per key. Null keys never match.

    AQE splits a skewed partition only if both inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A table that was just deduplicated on the key
    breaks the first condition, and a subsequent ``groupBy(key)`` the second. Adding the key's hash
    to the join key gives the join its own shuffles, so it can always be split.

    When salting is required, :func:`hot_keys` are counted in the stored column that ``key`` was
    read from. Pass them as ``hot`` if the key is computed or was not read through this library.
    """
    key_cols = _key_columns(key)
    for name in key_cols:
        if (
            len({side.schema[name].dataType.simpleString() for side in (rows, table)})
            > 1
        ):
            raise TypeError(
                f"{name} must have one type on both sides, or its hashes would differ"
            )
    rows, table, key_cols = _salt_hot_keys(rows, table, key_cols, hot)
    key_hash = F.hash(*key_cols)
    left = rows.withColumn(_KEY_HASH, key_hash)
    right = table.withColumn(_KEY_HASH, key_hash)
    return left.join(right, [_KEY_HASH, *key_cols], how).drop(_KEY_HASH, _SALT)


def lookup_null_safe(
    rows: DataFrame, table: DataFrame, key: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe :func:`lookup`, preserving the column order of ``rows``.

    Spark shuffles a null-safe join on derived expressions, so this join can always be split too.
    """
    return join_null_safe(
        *_salt_hot_keys(rows, table, _key_columns(key), None), how
    ).drop(_SALT)


def join_null_safe(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe join without skew handling, for a small ``table`` or unskewed keys."""
    aliases = {name: f"_other_{name}" for name in key}
    condition = reduce(
        and_, (col(name).eqNullSafe(col(aliases[name])) for name in aliases)
    )
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def flag_unknown(rows: DataFrame, members: DataFrame, key: str, flag: str) -> DataFrame:
    """Add the boolean column ``flag``, true where ``key`` is null or missing from ``members``."""
    known_keys = members.select(key).distinct().withColumn(flag, lit(False))
    return lookup(rows, known_keys, key).withColumn(flag, col(flag).isNull())


def flag_probable_matches(rows: DataFrame, keys: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``, true for all :func:`matching` rows and a few false positives.

    The keys are hashed into a fixed-size broadcast bitmap (a single-hash Bloom filter), so ``rows``
    is not shuffled. More keys only raise the false positive rate.
    """
    key_hash = xxhash64(*keys.columns)
    word = shiftrightunsigned(key_hash, 64 - _BITMAP_WORD_BITS)
    bit = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys.groupBy(word.alias("_word")).agg(bit_or(bit).alias("_bits"))
    is_set = bit.bitwiseAND(coalesce("_bits", lit(0))) != 0
    joined = rows.join(broadcast(bitmap), word == col("_word"), "left")
    return joined.withColumn(flag, is_set).drop("_word", "_bits")


def probably_matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all :func:`matching` rows and a few false positives, without shuffling ``rows``."""
    return (
        flag_probable_matches(rows, keys, "_likely").filter("_likely").drop("_likely")
    )


def matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Perform a null-safe semi join of ``rows`` to ``keys``, optimized for few matches."""
    return _join_probable_matches(rows, keys, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Perform a null-safe anti join, shuffling only probable matches. ``rows`` is read twice."""
    unmatched = (
        flag_probable_matches(rows, keys, "_likely")
        .filter("NOT _likely")
        .drop("_likely")
    )
    return unmatched.unionByName(_join_probable_matches(rows, keys, "left_anti"))


def _join_probable_matches(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Sort-merge join the probable matches to ``keys``.

    So few rows pass the bitmap filter that broadcasting the keys would only add driver overhead.
    """
    return lookup_null_safe(
        probably_matching(rows, keys), keys.hint("merge"), keys.columns, how
    )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _key_columns(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def hot_keys(source: DataFrame, key: str | Sequence[str]) -> DataFrame | None:
    """Return keys with too many rows in ``source`` for one task, or None if AQE handles skew."""
    spark = source.sparkSession
    if not needs_salting(spark):
        return None
    num_salts = least(
        ceil(count("*") / _ROWS_PER_SALT), lit(get_shuffle_partitions(spark))
    )
    salt_counts = source.groupBy(*_key_columns(key)).agg(
        num_salts.cast("int").alias("_salts")
    )
    hottest_first = salt_counts.filter(col("_salts") > 1).sort(
        desc("_salts"), *_key_columns(key)
    )
    return hottest_first.limit(_MAX_SALTED_KEYS)


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, key: list[str], hot: DataFrame | None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides and their join key, salted where Spark would not handle a hot key.

    A hot key's row in ``table`` is replicated for every salt value. Its ``rows`` are salted by
    partition id, which spreads even identical rows and, unlike a random salt, is deterministic
    across task retries.
    """
    if hot is None and (source := read_origin_columns(rows, key)) is not None:
        hot = hot_keys(source, key)
    if hot is None:
        return rows, table, key

    rows, table = (join_null_safe(side, broadcast(hot), key) for side in (rows, table))
    num_salts = coalesce("_salts", lit(1))
    row_salt = spark_partition_id() % num_salts
    all_salts = sequence(lit(0), num_salts - 1)
    return (
        rows.withColumn(_SALT, row_salt).drop("_salts"),
        table.withColumn(_SALT, explode(all_salts)).drop("_salts"),
        [*key, _SALT],
    )
