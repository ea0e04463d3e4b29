"""Warehouse table locations and staleness checks."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from orderloom.datasets import EXPORT_DATE, Dataset
from orderloom.sources.files import Folder
from orderloom.sources.scratch import create_scratch_folder
from orderloom.sources.tables import (
    MissingTableError,
    CommitMetadata,
    Table,
    Version,
    null_safe_isin,
)

MONTH = "partition_year_month"
BUILT_FROM = "built_from"

_WITHDRAWN = "withdrawn_exports"
_LAYERS = ("bronze", "silver", "gold", "quality", "models")
_MONTHLY_TABLES = ("fact_sales", "fact_order_item", "published_sales")


class Warehouse:
    """The tables under ``<root>/{bronze,silver,gold,quality,models}``, at any Hadoop URI."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse on shared scratch storage for the application's lifetime."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def table(self, layer: str, name: str) -> Table:
        """Return the table ``<root>/<layer>/<name>``. Item-grain facts are partitioned by month."""
        partition_by = MONTH if name in _MONTHLY_TABLES else None
        return Table(self.spark, f"{self.root}/{layer}/{name}", partition_by)

    def tables(self) -> list[Table]:
        """List every table that has been written to, across all five layers."""
        root = Folder(self.spark, self.root)
        return [
            self.table(layer, name)
            for layer in _LAYERS
            for name in root.names(f"{layer}/*")
        ]

    def bronze(self, dataset: Dataset) -> Table:
        """Return the append-only table of a dataset's raw string records."""
        return self.table("bronze", dataset.raw_table)

    def raw(self, dataset: Dataset) -> DataFrame:
        """Read all ingested rows of the dataset as strings, excluding withdrawn exports."""
        bronze = self.bronze(dataset)
        return bronze.read().filter(~_is_exported_on(bronze.note(_WITHDRAWN, ())))

    def withdraw(self, dataset: Dataset, export_date: date) -> None:
        """Mark the export of ``export_date`` as withdrawn so that :meth:`raw` skips it."""
        bronze = self.bronze(dataset)
        if not bronze.exists():
            raise MissingTableError(bronze.path)
        bronze.annotate(
            {
                _WITHDRAWN: sorted(
                    {*bronze.note(_WITHDRAWN, ()), export_date.isoformat()}
                )
            }
        )

    def changes(self, dataset: Dataset, since_version: int) -> DataFrame:
        """Return the rows ingested or withdrawn after the bronze version ``since_version``."""
        bronze = self.bronze(dataset)
        already_withdrawn = bronze.version(since_version).notes.get(_WITHDRAWN, ())
        is_newly_withdrawn = _is_exported_on(
            set(bronze.note(_WITHDRAWN, ())).difference(already_withdrawn)
        )
        return bronze.appended_since(since_version).union(
            bronze.read().filter(is_newly_withdrawn)
        )

    def silver(self, dataset: Dataset) -> Table:
        """Return the table of a dataset's cleaned rows."""
        return self.table("silver", dataset.silver_table)

    def gold(self, name: str) -> Table:
        """Return a dimension, fact or other analytics table."""
        return self.table("gold", name)

    def quality(self, name: str) -> Table:
        """Return a data quality report or quarantine table."""
        return self.table("quality", name)

    def model(self, name: str) -> Table:
        """Return the table that stores a trained model."""
        return self.table("models", name)


def _is_exported_on(export_dates: Iterable[str]) -> Column:
    return null_safe_isin(
        EXPORT_DATE, [date.fromisoformat(day) for day in export_dates]
    )


def update_if_stale(
    target: Table,
    sources: Sequence[Table],
    write: Callable[[CommitMetadata], None],
    settings: str = "",
) -> None:
    """Call ``write`` unless ``target`` was built from the current ``sources`` and ``settings``.

    ``write`` commits the metadata it receives together with the rows. Each table therefore tracks
    its own progress, and an interrupted run resumes with exactly the tables it did not finish.
    """
    source_versions = {source.name: source.version().number for source in sources}
    metadata = {BUILT_FROM: source_versions, "settings": settings}
    if not metadata.items() <= target.version().notes.items():
        write(metadata)


def last_processed_version(target_version: Version, source: Table) -> int:
    """Return the version of ``source`` that ``target_version`` was built from, or 0 if unknown."""
    return target_version.notes.get(BUILT_FROM, {}).get(source.name, 0)
