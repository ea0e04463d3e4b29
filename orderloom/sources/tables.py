"""Plain Parquet tables with crash-safe writes.

Any Spark job can read a table by its path. However, Spark's overwrite mode deletes the old data
before writing the new data, and cannot overwrite a path it is reading. Each write is therefore
staged in a hidden folder, committed, and only then moved into place::

    orders/part-*.parquet               current data files
    orders/_staged/<write>/             staged files waiting to be moved into place
    orders/_retired/<write>/            files replaced by a write
    orders/_published/0000000001.json   commit record: file changes, schema and job metadata

A write that fails before its commit leaves the table unchanged, and one that fails afterwards is
completed by the next job. Nothing is deleted: :meth:`Table.unused_folders` lists what a retention
job can remove. Each table supports one job at a time.
"""

import json
import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index, url_decode
from pyspark.sql.types import StructType

from orderloom.sources.files import Folder
from orderloom.sources.literals import create_empty_df
from orderloom.sources.origins import with_origin_metadata
from orderloom.sources.scratch import PARQUET_CODEC

CommitMetadata = Mapping[str, Any]

FILE_COLUMN = "_file"

_log = logging.getLogger(__name__)

_STAGED = "_staged"
_RETIRED = "_retired"
_PUBLISHED = "_published"
_SOURCES = "_sources"
_PENDING_FILE = "_pending.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MissingTableError(FileNotFoundError):
    """Raised when the table has no published version or its files are still being moved."""


class SchemaConflictError(ValueError):
    """Raised when a write would change the type of an existing column."""


@dataclass(frozen=True)
class Version:
    """The commit record for one write. Version 0 is the state before the first commit.

    ``leaving`` and ``entering`` list the removed and added files or partition folders. ``notes``
    is metadata committed atomically with the data, so jobs use it to track their progress.
    """

    number: int = 0
    schema: dict = field(default_factory=lambda: StructType().jsonValue())
    notes: CommitMetadata = field(default_factory=dict)
    write: str = ""
    leaving: Sequence[str] = ()
    entering: Sequence[str] = ()


class Table:
    """A Parquet table at ``path``, optionally partitioned by the column ``partition_by``."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.partition_by = partition_by
        self._folder = Folder(spark, path)
        self._entries = f"{partition_by}=*" if partition_by else "part-*"
        self.path = self._folder.path
        self.name = self.path.rpartition("/")[2]

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the latest one after completing any interrupted write."""
        if number is None:
            if self._folder.has(_PENDING_FILE):
                self._move_into_place(
                    Version(**json.loads(self._folder.read_text(_PENDING_FILE)))
                )
            latest_file = self._folder.last_name(f"{_PUBLISHED}/*.json")
            number = int(latest_file.removesuffix(".json")) if latest_file else 0
        if number == 0:
            return Version()
        return Version(**json.loads(self._folder.read_text(_version_file(number))))

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.version().number > 0

    def note(self, name: str, default: Any = None) -> Any:
        """Return a value from the latest version's commit metadata."""
        return self.version().notes.get(name, default)

    def read(
        self, entries: Collection[str] | None = None, with_file: bool = False
    ) -> DataFrame:
        """Read the whole table, or only the given files or partition folders.

        ``with_file`` adds each row's file path, relative to the table, as :data:`FILE_COLUMN`. As
        with any Parquet folder, the result is valid only until its files are replaced.
        """
        if self._folder.has(_PENDING_FILE) or not (latest := self.version()).number:
            raise MissingTableError(self.path)
        schema = StructType.fromJson(latest.schema)
        paths = (
            [self.path]
            if entries is None
            else [f"{self.path}/{name}" for name in entries]
        )
        if not paths:
            return create_empty_df(
                self.spark, schema.add(FILE_COLUMN, "string") if with_file else schema
            )
        reader = self.spark.read.schema(
            with_origin_metadata(self.spark, schema, self.path)
        )
        df = reader.option("basePath", self.path).parquet(*paths)
        relative_path = substring_index(
            "_metadata.file_path", "/", -2 if self.partition_by else -1
        )
        file_cols = [
            url_decode(F.replace(relative_path, lit("+"), lit("%2B"))).alias(
                FILE_COLUMN
            )
        ]
        return df.select(*map(quoted, schema.names), *(file_cols if with_file else []))

    def partition_folders(self, values: Collection) -> list[str]:
        """List the existing folders for these partition values. None selects the null partition."""
        partition_values = {None if value is None else str(value) for value in values}
        folders = self._folder.names(self._entries)
        return [name for name in folders if _partition_value(name) in partition_values]

    def read_partitions(self, values: Collection) -> DataFrame:
        """Read the given partitions without scanning any others."""
        return self.read(self.partition_folders(values))

    def appended_since(self, number: int) -> DataFrame:
        """Read the rows added to an append-only table after version ``number``."""
        return self.read(
            [
                name
                for version in self._writes_after(number)
                for name in version.entering
            ]
        )

    def partitions_changed_since(self, number: int) -> set[str | None]:
        """Return the partitions with files added or removed after version ``number``."""
        changes = (
            (*version.leaving, *version.entering)
            for version in self._writes_after(number)
        )
        return {_partition_value(name) for entries in changes for name in entries}

    def _writes_after(self, number: int) -> list[Version]:
        return [self.version(i + 1) for i in range(number, self.version().number)]

    def as_sql(self) -> str:
        """Return a Spark SQL query that reads the table's contents at execution time."""
        types = {quoted(name): dtype for name, dtype in self.read().dtypes}
        columns = (
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in types.items()
        )
        return f"SELECT {', '.join(columns)} FROM parquet.{quoted(self._folder.absolute_path())}"

    def sources(self) -> DataFrame:
        """Return every ``source`` file recorded by :meth:`append`."""
        if not (self.exists() and self._folder.has(_SOURCES)):
            return create_empty_df(self.spark, "source string")
        return self.spark.read.text(f"{self.path}/{_SOURCES}/lists").toDF("source")

    def replace(
        self,
        df: DataFrame,
        notes: CommitMetadata | None = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite the table with ``df``, replacing its rows, schema, partitions and metadata.

        Set ``clustered`` to skip the shuffle if ``df`` is already clustered by partition value.
        """
        df = df if clustered else self._clustered(df)
        base = Version(self.version().number)
        self._write(df, base, self._folder.names(self._entries), notes)

    def append(
        self,
        df: DataFrame,
        notes: CommitMetadata | None = None,
        sources: Sequence[str] = (),
    ) -> None:
        """Append rows without rewriting existing files. New columns are null in older rows.

        ``sources`` lists the input files to record for :meth:`sources`.
        """
        self._write(self._clustered(df), self.version(), [], notes, sources)

    def replace_partitions(
        self,
        df: DataFrame,
        values: Collection,
        notes: CommitMetadata | None = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite the partitions in ``values``, dropping those that have no rows in ``df``."""
        df = df if clustered else self._clustered(df)
        self._write(df, self.version(), self.partition_folders(values), notes)

    def replace_files(
        self,
        df: DataFrame,
        files: Sequence[str],
        notes: CommitMetadata | None,
        retained_df: DataFrame | None = None,
    ) -> None:
        """Replace ``files``, as named by :meth:`read`, with ``df`` and drop emptied partitions.

        ``retained_df`` holds the rows to keep from those files. They are copied without a shuffle.
        """
        df = (
            self._clustered(df)
            if retained_df is None
            else retained_df.unionByName(self._clustered(df))
        )
        removed = set(files)
        for partition in {name.partition("/")[0] for name in files if "/" in name}:
            partition_files = {
                f"{partition}/{name}"
                for name in self._folder.names(f"{partition}/part-*")
            }
            if partition_files <= removed:
                removed = removed - partition_files | {partition}
        self._write(df, self.version(), sorted(removed), notes)

    def annotate(self, notes: CommitMetadata) -> None:
        """Update the commit metadata without changing any data."""
        base = self.version()
        if any(base.notes.get(name) != value for name, value in notes.items()):
            self.publish(Version(base.number + 1, base.schema, {**base.notes, **notes}))

    def unused_folders(self) -> list[str]:
        """List the folders that hold replaced files or the output of failed writes."""
        retired = [
            f"{_RETIRED}/{write_id}" for write_id in self._folder.names(f"{_RETIRED}/*")
        ]
        staged = [
            f"{_STAGED}/{write_id}" for write_id in self._folder.names(f"{_STAGED}/*")
        ]
        unused = [] if self._folder.has(_PENDING_FILE) else retired + staged
        return [f"{self.path}/{name}" for name in unused]

    def publish(self, version: Version) -> None:
        """Commit a staged write by saving its commit record, then move its files into place."""
        if self._folder.has(_version_file(version.number)):
            raise FileExistsError(f"Another job has written to {self.path}")
        self._folder.create_text(_PENDING_FILE, json.dumps(asdict(version)))
        self._move_into_place(version)
        _log.info("Published version %d of %s", version.number, self.path)

    def _move_into_place(self, version: Version) -> None:
        """Apply a commit's file moves. Safe to retry after a failure at any step."""
        folder = self._folder
        staging_dir = f"{_STAGED}/{version.write}"
        for name in version.leaving:
            if not folder.has(retired_path := f"{_RETIRED}/{version.write}/{name}"):
                folder.move(name, retired_path)
        for name in (*version.entering, _SOURCES):
            if folder.has(f"{staging_dir}/{name}"):
                folder.move(f"{staging_dir}/{name}", name)
        if version.write and folder.has(staging_dir):
            folder.move(staging_dir, f"{_PUBLISHED}/{version.write}")
        folder.move(_PENDING_FILE, _version_file(version.number))

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files and split skewed partitions."""
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def _write(
        self,
        df: DataFrame,
        base: Version,
        removed: Sequence[str],
        notes: CommitMetadata | None,
        sources: Sequence[str] = (),
    ) -> None:
        schema = _merge_schemas(base, df.schema)
        number = base.number + 1
        write_id = f"v{number}-{uuid4().hex}"
        staging_dir = f"{_STAGED}/{write_id}"
        writer = df.write.option("compression", PARQUET_CODEC)
        writer.parquet(f"{self.path}/{staging_dir}", partitionBy=self.partition_by)
        added = self._folder.names(f"{staging_dir}/{self._entries}")
        if not added and set(self._folder.names(self._entries)) <= set(removed):
            # Readers infer the schema from a data file, so even an empty table needs one.
            added = [f"{self.partition_by}={_NULL_PARTITION}"]
            empty_df = create_empty_df(self.spark, schema).drop(self.partition_by)
            empty_df.write.parquet(f"{self.path}/{staging_dir}/{added[0]}")
        if sources:
            self._folder.create_text(
                f"{staging_dir}/{_SOURCES}/lists/{write_id}.txt", "\n".join(sources)
            )
        notes = {**base.notes, **(notes or {})}
        self.publish(
            Version(number, schema.jsonValue(), notes, write_id, removed, added)
        )


def _version_file(number: int) -> str:
    return f"{_PUBLISHED}/{number:010d}.json"


def _partition_value(entry: str) -> str | None:
    value = unquote(entry.partition("/")[0].partition("=")[2])
    return None if value == _NULL_PARTITION else value


def _merge_schemas(base: Version, incoming_schema: StructType) -> StructType:
    """Append new columns to the stored schema. Names are case-insensitive, as in Spark."""
    schema = StructType.fromJson(base.schema)
    stored_types = {
        column.name.lower(): column.dataType.simpleString() for column in schema
    }
    for column in incoming_schema:
        stored_type = stored_types.get(column.name.lower())
        incoming_type = column.dataType.simpleString()
        if stored_type is None:
            schema.add(column.name, column.dataType)
        elif stored_type != incoming_type:
            raise SchemaConflictError(
                f"Column {column.name} is stored as {stored_type}, not {incoming_type}"
            )
    return schema


def quoted(name: str) -> str:
    """Backtick-quote a column name that may contain dots or other special characters."""
    return "`" + name.replace("`", "``") + "`"


def distinct_values(df: DataFrame, column: Column | str) -> set:
    """Collect the distinct values of a low-cardinality column, such as a partition month."""
    return {value for (value,) in df.select(column).distinct().collect()}


def null_safe_isin(column: str, values: Collection) -> Column:
    """Like ``isin``, except that None matches null and the result is never null."""
    is_match = col(column).isin([value for value in values if value is not None])
    return (
        col(column).isNull() | is_match
        if None in values
        else col(column).isNotNull() & is_match
    )
