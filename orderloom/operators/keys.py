"""Hash-based integer surrogate keys that need no global sequence."""

import logging
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from orderloom.operators.joins import join_null_safe
from orderloom.sources.scratch import materialize

# Foreign key for fact rows whose dimension lookup failed. No dimension row has this key.
UNKNOWN_KEY = -1

_log = logging.getLogger(__name__)


class KeyCollisionError(ValueError):
    """Two members of a dimension would share a surrogate key."""


def hashed_key(natural_key: str, attempt: int = 0, bits: int = 63) -> Column:
    """Deterministically hash the natural key and attempt to a key from 0 to ``2 ** bits - 1``."""
    return shiftrightunsigned(xxhash64(natural_key, lit(attempt)), 64 - bits)


def make_id_shortener(members: DataFrame, natural_key: str) -> Callable[[str], Column]:
    """Return a function that hashes an id column to reduce shuffle size, preserving nulls.

    All ids must be among the distinct ``members``. If two members' hashes collide, the function
    leaves ids unchanged.
    """

    def hash_id(name: str) -> Column:
        return when(col(name).isNotNull(), hashed_key(name))

    collisions = members.groupBy(hash_id(natural_key)).count().filter(col("count") > 1)
    return col if collisions.count() else hash_id


def assign_keys(
    members: DataFrame,
    natural_key: str,
    key: str,
    earlier: DataFrame | None = None,
    rehashes: int = 4,
    bits: int = 63,
) -> DataFrame:
    """Add the unique, non-negative surrogate ``key`` to ``members``, which has one row per id.

    An id keeps its key from ``earlier``, the dimension's previous load, and a new id gets its hash.
    With billions of ids even 63-bit hashes collide, so uniqueness is always validated. On a
    collision, the existing member, or else the smallest id, keeps the key and the rest are
    rehashed. Each rehash is logged, and a collision remaining after ``rehashes`` retries raises
    :class:`KeyCollisionError`; with 0, any collision does.
    """
    if earlier is None:
        keyed = members.withColumn("_kept", lit(None).cast("long"))
    else:
        existing_keys = earlier.select(natural_key, col(key).alias("_kept"))
        keyed = join_null_safe(members, existing_keys, [natural_key])
    keyed = keyed.withColumn(key, coalesce("_kept", hashed_key(natural_key, 0, bits)))

    priority = struct(isnull("_kept").alias("is_new"), natural_key)
    for attempt in count(1):
        keyed = materialize(keyed)
        duplicate_keys = keyed.groupBy(key).count().filter(col("count") > 1).select(key)
        if not (collisions := duplicate_keys.count()):
            return keyed.select(key, *members.columns)
        if attempt > rehashes:
            raise KeyCollisionError(
                f"{collisions} values of {key} have several of {natural_key}"
            )
        _log.warning(
            "Rehash %d: %d values of %s are contested", attempt, collisions, key
        )
        colliding_rows = keyed.join(duplicate_keys, key, "left_semi")
        owners = colliding_rows.groupBy(key).agg(F.min(priority).alias("_owner"))
        next_key = when(
            col("_owner") != priority, hashed_key(natural_key, attempt, bits)
        )
        joined = keyed.join(owners, key, "left")
        keyed = joined.withColumn(key, coalesce("_kept", next_key, key)).drop("_owner")


def find_key_overrides(
    ids: DataFrame, dimension: DataFrame, natural_key: str, key: str
) -> DataFrame:
    """Return the ``key`` of unknown and rehashed ``ids``, whose key differs from their hash."""
    distinct_ids = ids.select(natural_key).dropna().distinct()
    keyed = distinct_ids.join(dimension.select(natural_key, key), natural_key, "left")
    return keyed.fillna({key: UNKNOWN_KEY}).filter(col(key) != hashed_key(natural_key))
