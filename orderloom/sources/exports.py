"""Export archive with one Parquet table per dataset, holding raw CSV strings and export dates."""

from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.datasets import EXPORT_DATE, Dataset
from orderloom.sources.origins import with_origin_metadata


@dataclass(frozen=True)
class Exports:
    """The tables ``<folder>/raw_*.parquet``, optionally narrowed to a span of export dates."""

    spark: SparkSession
    folder: str
    later_than: date | None = None
    up_to: date | None = None

    def raw(self, dataset: Dataset) -> DataFrame:
        """Read the dataset's exported rows as raw strings."""
        path = f"{self.folder}/{dataset.raw_table}.parquet"
        df = self.spark.read.schema(
            with_origin_metadata(self.spark, dataset.raw_schema, path)
        ).parquet(path)
        if self.later_than:
            df = df.filter(col(EXPORT_DATE) > self.later_than)
        if self.up_to:
            df = df.filter(col(EXPORT_DATE) <= self.up_to)
        return df

    def typed(self, dataset: Dataset) -> DataFrame:
        """Read and cast the dataset's exported rows, keeping duplicates and old versions."""
        return dataset.typed(self.raw(dataset))

    def landing_lines(self) -> DataFrame:
        """Read the numbered lines of the CSV files that have not been ingested yet."""
        reader = self.spark.read.schema(
            "file_name string, line_no long, line_text string"
        )
        return reader.parquet(f"{self.folder}/landing_lines.parquet")

    def through(self, day: date) -> "Exports":
        """Return the exports up to and including ``day``."""
        return replace(self, up_to=day)

    def after(self, day: date) -> "Exports":
        """Return the exports after ``day``."""
        return replace(self, later_than=day)

    def on(self, day: date) -> "Exports":
        """Return only the export for ``day``."""
        return replace(self, later_than=day - timedelta(days=1), up_to=day)

    def dates(self, datasets: tuple[Dataset, ...]) -> list[date]:
        """Return the distinct export dates across ``datasets`` in ascending order."""
        dates_df = reduce(
            DataFrame.union,
            (self.raw(dataset).select(EXPORT_DATE) for dataset in datasets),
        )
        return sorted(row[EXPORT_DATE] for row in dates_df.distinct().collect())
