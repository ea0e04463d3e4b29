"""Table storage: publishing, schema evolution, partitions, upserts and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from orderloom.sources.files import Folder
from orderloom.sources.literals import create_literal_df
from orderloom.sources.scratch import materialize, materialized, create_scratch_folder
from orderloom.sources.tables import MissingTableError, SchemaConflictError, Table
from orderloom.sources.upserts import upsert
from tests.support import assert_rows


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "table")


@pytest.fixture
def monthly(spark, tmp_path):
    return Table(spark, tmp_path / "monthly", partition_by="month")


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, "key int, month string")


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(MissingTableError):
        table.read()


def test_append_evolves_schema_and_preserves_existing_files(spark, table):
    table.append(create_literal_df(spark, [("x",)], "a string"))
    initial_files = set(table.read().inputFiles())
    table.append(create_literal_df(spark, [("", "y")], "`b.c` string, a string"))
    assert table.read().columns == ["a", "b.c"]
    assert_rows(table.read(), [("x", None), ("y", "")])
    assert_rows(table.appended_since(1), [("y", "")])
    assert initial_files < set(table.read().inputFiles())


def test_append_rejects_column_type_change(spark, table):
    table.append(create_literal_df(spark, [("x",)], "a string"))
    with pytest.raises(SchemaConflictError, match="stored as string, not int"):
        table.append(create_literal_df(spark, [(1,)], "A int"))
    assert_rows(table.read(), [("x",)])
    assert table.unused_folders() == []


def test_replace_leaves_no_stale_partitions(monthly, rows):
    monthly.replace(rows((1, "2024-01"), (2, "2024-02"), (3, None)))
    monthly.replace(rows((4, "2024-01")))
    assert_rows(monthly.read(), [(4, "2024-01")])
    [unused_folder] = monthly.unused_folders()
    assert len(list(Path(unused_folder).iterdir())) == 3
    monthly.replace(rows())
    assert monthly.read().dtypes == rows().dtypes
    assert monthly.read().isEmpty()


def test_partitions_can_be_overwritten_or_cleared(monthly, rows):
    monthly.replace(rows((1, "a=b/c"), (2, "007"), (3, None)))
    monthly.replace_partitions(rows((4, "a=b/c")), ["a=b/c", None])
    assert_rows(monthly.read(), [(4, "a=b/c"), (2, "007")])


@pytest.mark.parametrize("values", [[], [(1, "it's \\ 007"), (2, "007"), (3, None)]])
def test_replaced_table_is_readable_by_path_and_sql(
    spark, table, monthly, rows, values
):
    for target in (table, monthly):
        target.replace(rows((8, "old"), (9, "007")))
        query = target.as_sql()
        target.replace(rows(*values))
        assert spark.sql(query).dtypes == rows().dtypes
        assert_rows(spark.sql(query), values)
        assert_rows(spark.read.parquet(target.path), values)


@pytest.mark.parametrize("moves", range(6))
def test_write_interrupted_between_moves_is_recovered(
    spark, monthly, rows, monkeypatch, moves
):
    monthly.replace(rows((1, "jan"), (2, "feb")))
    original_move = Folder.move
    remaining_moves = iter(range(moves))

    def move_or_fail(*args):
        if next(remaining_moves, None) is None:
            raise InterruptedError
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", move_or_fail)
        monthly.replace(rows((3, "feb"), (4, "mar")), {"load": 2})
    with pytest.raises(MissingTableError):
        monthly.read()
    assert monthly.unused_folders() == []
    assert monthly.note("load") == 2
    assert_rows(spark.read.parquet(monthly.path), [(3, "feb"), (4, "mar")])


def test_upsert_rewrites_only_changed_partitions(monthly, rows):
    upsert(monthly, rows((1, "jan"), (2, "feb"), (3, None), (None, "mar")), ["key"])
    upsert(monthly, rows((1, "jan"), (3, "apr"), (None, "mar")), ["key"])
    assert_rows(monthly.read(), [(1, "jan"), (2, "feb"), (3, "apr"), (None, "mar")])
    assert monthly.partitions_changed_since(1) == {None, "apr"}
    upsert(monthly, rows((3, "apr")), ["key"])
    assert monthly.version().number == 2


def test_failed_upsert_preserves_existing_rows(spark, table, rows):
    upsert(table, rows((1, "kept")), ["key"])
    month = when(col("id") == 3, raise_error("broken input")).otherwise("new")
    failing_df = spark.range(4).select(
        col("id").cast("int").alias("key"), month.alias("month")
    )
    with pytest.raises(Exception, match="broken input"):
        upsert(table, failing_df, ["key"])
    assert_rows(table.read(), [(1, "kept")])


def test_corrupt_table_is_not_treated_as_missing(table, rows):
    upsert(table, rows((1, "a")), ["key"])
    for path in Path(table.path).rglob("*.parquet"):
        # Simulate file corruption.
        path.write_bytes(b"not parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        upsert(table, rows((2, "b")), ["key"])
    assert table.version().number == 1


def test_two_writers_cannot_publish_the_same_version(table, rows):
    table.replace(rows((1, "a")))
    with pytest.raises(FileExistsError):
        table.publish(table.version())


@pytest.mark.parametrize("month", ["jan", "a+b 50%/c"])
def test_upsert_keeps_one_row_per_key_and_preserves_unchanged_files(
    spark, table, monthly, rows, month
):
    for target in (table, monthly):
        upsert(target, rows((1, month)), ["key"])
        initial_files = set(target.read().inputFiles())
        upsert(target, rows((2, month), (None, month)).coalesce(1), ["key"])
        upsert(target, rows((1, month), (2, None), (3, month)), ["key"])
        expected = [(1, month), (2, None), (3, month), (None, month)]
        assert_rows(spark.read.parquet(target.path), expected)
        assert initial_files < set(target.read().inputFiles())


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    df = materialize(rows((1, "a")))
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(base_dir.removeprefix("file:") in file for file in df.inputFiles())


def test_materialized_cleans_up_temp_files_on_failure(rows):
    with pytest.raises(InterruptedError), materialized(rows((1, "a"))) as df:
        files = [Path(uri.removeprefix("file:")) for uri in df.inputFiles()]
        assert all(file.exists() for file in files)
        raise InterruptedError
    assert files and not any(file.exists() for file in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "step")
