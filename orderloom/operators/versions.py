"""Deduplication, slowly changing dimensions (SCD) and snapshot diffs for keyed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    unix_date,
    when,
    xxhash64,
)

from orderloom.functions.measures import true_condition_names
from orderloom.operators.joins import flag_probable_matches, join_null_safe, lookup


def first_per_key(
    rows: DataFrame,
    key: Sequence[str],
    rank: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``rank``, then the smallest values.

    Values are compared in column order with nulls last, so the result never depends on row order.
    This uses an aggregate rather than a window: duplicates are reduced map-side before the shuffle,
    and selecting only the key costs the same as a plain ``distinct``. Any ``aggregates`` are
    computed over all rows of the key and added as columns.
    """
    value_cols = [name for name in rows.columns if name not in key]
    order_by = [] if rank is None else [rank.alias("_rank")]
    for name in value_cols:
        order_by += [isnull(name).alias(f"_no_{name}"), name]
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    deduped_df = rows.groupBy(*key).agg(
        F.min(struct(*order_by)).alias("_winner"), *agg_exprs
    )
    columns = (name if name in key else f"_winner.{name}" for name in rows.columns)
    return deduped_df.select(*columns, *aggregates)


def latest_per_key(
    rows: DataFrame, key: Sequence[str], dated_by: str, **aggregates: Column
) -> DataFrame:
    """Return the latest row for each key, according to the date column ``dated_by``."""
    return first_per_key(rows, key, rank=-unix_date(dated_by), **aggregates)


def deduplicate_mostly_unique(
    rows: DataFrame, key: Sequence[str], dated_by: str
) -> DataFrame:
    """Deduplicate like :func:`latest_per_key`, optimized for stored rows with few duplicate keys.

    A first pass shuffles only the key hashes, so that rows with a unique hash can skip the shuffle.
    """
    hashed_df = rows.withColumn("_hash", xxhash64(*key))
    duplicate_hashes = (
        hashed_df.groupBy("_hash").count().filter(col("count") > 1).select("_hash")
    )
    flagged_df = flag_probable_matches(hashed_df, duplicate_hashes, "_repeated")
    unique_df = flagged_df.filter("NOT _repeated").select(*rows.columns)
    probable_duplicates = flagged_df.filter("_repeated").select(*rows.columns)
    return unique_df.union(latest_per_key(probable_duplicates, key, dated_by))


def scd1_upsert(
    target_df: DataFrame | None, source_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply an SCD Type 1 upsert: update matching rows, insert new ones and delete nothing.

    ``source_df`` must have one row per key, and its nulls also overwrite target values. Key
    matching is null-safe, which keeps the upsert idempotent.
    """
    if target_df is None:
        return source_df
    unmatched_df = join_null_safe(target_df, source_df.select(*key), key, "left_anti")
    return unmatched_df.unionByName(source_df)


def build_scd2_history(
    snapshots: DataFrame, key: Sequence[str], tracked_cols: Sequence[str], dated_by: str
) -> DataFrame:
    """Build SCD Type 2 history, with one validity period per run of unchanged ``tracked_cols``.

    ``snapshots`` must have one row per key and date, so a key's window holds at most one row per
    day, however often the key was exported.
    """
    window = Window.partitionBy(*key).orderBy(dated_by)
    values = struct(*tracked_cols)
    flagged_df = snapshots.withColumn(
        "_changed", ~values.eqNullSafe(lag(values).over(window))
    )
    return flagged_df.filter("_changed").select(
        *key,
        row_number().over(window).alias("version_no"),
        *tracked_cols,
        col(dated_by).alias("valid_from"),
        lead(dated_by).over(window).alias("valid_to"),
    )


def lookup_as_of(rows: DataFrame, history: DataFrame, key: str, day: str) -> DataFrame:
    """Join each row to the ``history`` version valid on ``day`` (see :func:`build_scd2_history`).

    Dates before a key's first version fall back to that version as the best available match.
    Unmatched keys get nulls. Before filtering, each row joins to at most one version per export,
    and hot keys can be split as in any other lookup.
    """
    has_started = (col("valid_from") <= col(day)) | (col("version_no") == 1)
    not_expired = isnull("valid_to") | (col(day) < col("valid_to"))
    return lookup(rows, history, key).filter(
        isnull("version_no") | (has_started & not_expired)
    )


def row_digest(columns: Sequence[str]) -> Column:
    """Return a 128-bit hash of non-nested ``columns``, to shuffle in place of their values."""
    # xxhash64 skips nulls, so hash each column's null flag too.
    hash_inputs = [*columns, *map(isnull, columns)]
    return struct(*(xxhash64(lit(seed), *hash_inputs) for seed in range(2)))


def diff_snapshots(
    before_df: DataFrame, after_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ between two snapshots, each with one row per key.

    ``change`` is ``inserted``, ``deleted`` or ``updated``. For updates, ``changed_columns`` is a
    comma-separated list of the columns that differ. Key and value comparisons are null-safe.
    """
    value_cols = [name for name in after_df.columns if name not in key]

    def pack_structs(rows: DataFrame, alias: str) -> DataFrame:
        return rows.select(struct(*key).alias("_key"), struct(*value_cols).alias(alias))

    old, new = col("_old"), col("_new")
    change = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    changed_cols = true_condition_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in value_cols}
    )
    return (
        pack_structs(before_df, "_old")
        .join(pack_structs(after_df, "_new"), "_key", "full")
        .filter(~old.eqNullSafe(new))
        .select(
            "_key.*",
            change.alias("change"),
            when(change == "updated", array_join(changed_cols, ",")).alias(
                "changed_columns"
            ),
        )
    )
