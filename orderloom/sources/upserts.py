"""Copy-on-write upserts into Parquet tables."""

from collections.abc import Collection, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, every, struct

from orderloom.operators.joins import (
    join_null_safe,
    matching,
    anti_join,
    probably_matching,
)
from orderloom.sources.scratch import materialized
from orderloom.sources.tables import FILE_COLUMN, CommitMetadata, Table


def upsert(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    notes: CommitMetadata | None = None,
    *,
    within: Collection | None = None,
    complete_for: DataFrame | None = None,
    is_stored: bool = False,
) -> None:
    """Insert or replace ``rows``, one per key. Run an initial load only if the table is missing.

    Only files with changed rows are rewritten, so new keys cost no more than an append. If
    anything fails, the existing rows are left unchanged.

    ``within`` limits the scan to partitions known to contain all existing rows for these keys.
    ``complete_for`` holds partial keys for which ``rows`` is a full snapshot, such as the order IDs
    of these items. Other existing rows with those values are deleted. Set ``is_stored`` to skip
    materialization when ``rows`` are read directly from files outside the table.
    """
    if not table.exists():
        table.replace(rows, notes)
        return
    with ExitStack() as stack:
        source_df = rows if is_stored else stack.enter_context(materialized(rows))
        keys_df = source_df.select(*key) if complete_for is None else complete_for
        target_df = table.read(
            None if within is None else table.partition_folders(within), True
        )
        # Only these rows and their candidate matches in the source are shuffled with all columns.
        matched_df = stack.enter_context(materialized(matching(target_df, keys_df)))
        unchanged_by_file = _check_files_unchanged(matched_df, source_df, key)
        stale_files = [
            name for name, is_unchanged in unchanged_by_file.items() if not is_unchanged
        ]
        upserts_df = source_df
        if len(stale_files) < len(unchanged_by_file):
            upserts_df = anti_join(
                source_df,
                matched_df.filter(~col(FILE_COLUMN).isin(stale_files)).select(*key),
            )
        if stale_files or not upserts_df.isEmpty():
            retained_df = anti_join(table.read(stale_files), matched_df.select(*key))
            table.replace_files(upserts_df, stale_files, notes, retained_df)
        else:
            table.annotate(notes or {})


def _check_files_unchanged(
    matched_df: DataFrame, source_df: DataFrame, key: Sequence[str]
) -> dict[str, bool]:
    """Map each file in ``matched_df`` to whether the source leaves its matched rows unchanged."""
    row_struct = struct(*source_df.columns)
    candidates_df = probably_matching(source_df, matched_df.select(*key))
    joined_df = join_null_safe(
        matched_df.select(*key, FILE_COLUMN, row_struct.alias("_stored")),
        candidates_df.select(*key, row_struct.alias("_incoming")).hint("merge"),
        key,
    )
    is_unchanged = every(col("_stored").eqNullSafe(col("_incoming")))
    return dict(joined_df.groupBy(FILE_COLUMN).agg(is_unchanged).collect())
