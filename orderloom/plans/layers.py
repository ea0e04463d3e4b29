"""A common interface for reports, audits and models to read stored or computed layers."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.datasets import Dataset
from orderloom.operators.keys import assign_keys
from orderloom.plans.silver import Cleaner, RowSource, clean, current_rows, read_silver
from orderloom.plans.star import FACT_KEY, DIMENSION_DATASETS, Star
from orderloom.plans.warehouse import Warehouse
from orderloom.sources.exports import Exports
from orderloom.sources.files import Folder


class Layers(Star, ABC):
    """The star schema, its underlying raw data and a ``warehouse`` for job outputs."""

    warehouse: Warehouse

    def __init__(self, raw: RowSource, silver: RowSource):
        super().__init__(silver)
        self.raw = raw

    def typed(self, dataset: Dataset) -> DataFrame:
        """Return every exported row, typed and dated, including duplicates and old versions."""
        return dataset.typed(self.raw(dataset))

    def current(self, dataset: Dataset) -> DataFrame:
        """Return the current rows with all typed columns, including those that silver drops."""
        return current_rows(self.raw, dataset)

    @abstractmethod
    def keys(self, member: str) -> DataFrame:
        """Return a dimension's natural and surrogate keys, without its attributes."""

    @abstractmethod
    def keyed_star(
        self, members: Sequence[str], columns: Sequence[str]
    ) -> dict[str, DataFrame]:
        """Return the fact with ``columns`` and the dimensions in ``members`` for a business view.

        The DataFrames are keyed by table name and join on ``<member>_sk``.
        """


class ComputedLayers(Layers):
    """Silver and gold layers computed from an export archive at query time.

    Spark reads and cleans only the columns that each query needs. Outputs are temporary.
    """

    def __init__(self, exports: Exports, cleaner: Cleaner = clean):
        super().__init__(exports.raw, partial(cleaner, exports.raw))
        self._spark = exports.spark

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse.temporary(self._spark)

    def keys(self, member: str, earlier: DataFrame | None = None) -> DataFrame:
        ids = (
            self.raw(DIMENSION_DATASETS[member])
            .select(f"{member}_id")
            .dropna()
            .distinct()
        )
        return assign_keys(ids, f"{member}_id", f"{member}_sk", earlier)

    def keyed_star(
        self, members: Sequence[str], columns: Sequence[str]
    ) -> dict[str, DataFrame]:
        """Use natural keys as surrogate keys, saving key assignment and one join per dimension."""
        fact_df = self.sales(*(f"{member}_id" for member in members), *columns)
        dimensions = {}
        for member in members:
            # Casting to binary gives the join key its own shuffle, where Spark can split hot keys.
            join_key = {f"{member}_sk": col(f"{member}_id").cast("binary")}
            fact_df = fact_df.withColumns(join_key)
            dim_df = (
                self.product_categories()
                if member == "product"
                else self.dimension(member)
            )
            dimensions[f"dim_{member}"] = dim_df.withColumns(join_key)
        return {"fact_order_item": fact_df, **dimensions}


class StoredLayers(Layers):
    """Layers read from a built warehouse, with no repeated cleaning or joins. Outputs persist."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.raw, partial(read_silver, warehouse))
        self.warehouse = warehouse

    def keys(self, member: str) -> DataFrame:
        return (
            self.warehouse.gold(f"dim_{member}")
            .read()
            .select(f"{member}_sk", f"{member}_id")
        )

    def keyed_star(
        self, members: Sequence[str], columns: Sequence[str]
    ) -> dict[str, DataFrame]:
        table_names = ["fact_order_item", *(f"dim_{member}" for member in members)]
        return {name: self.warehouse.gold(name).read() for name in table_names}

    def dimension(self, member: str) -> DataFrame:
        return self.warehouse.gold(f"dim_{member}").read().drop(f"{member}_sk")

    def sales(self, *columns: str) -> DataFrame:
        fact_df = self.warehouse.gold("fact_sales").read()
        return fact_df.select(*FACT_KEY, *columns) if columns else fact_df


def open_layers(spark: SparkSession, path: str, cleaner: Cleaner = clean) -> Layers:
    """Open the layers at ``path``, the root of either a warehouse or an export archive.

    For an archive, ``cleaner`` computes the silver rows.
    """
    if Folder(spark, path).has("bronze"):
        return StoredLayers(Warehouse(spark, path))
    return ComputedLayers(Exports(spark, path), cleaner)
