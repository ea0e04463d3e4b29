"""Gold layer: the star schema, built from the stored silver tables."""

from functools import partial

from pyspark.sql import DataFrame

from orderloom.datasets import GEOLOCATION, ORDER_DATASETS
from orderloom.operators.keys import assign_keys
from orderloom.plans.silver import read_silver
from orderloom.plans.star import (
    DIMENSION_DATASETS,
    Star,
    build_date_dimension,
    with_dimension_keys,
)
from orderloom.plans.warehouse import Warehouse, update_if_stale
from orderloom.session import run_in_parallel
from orderloom.sources.tables import CommitMetadata, Table


def read_stored_star(warehouse: Warehouse) -> Star:
    """Return the star schema backed by the warehouse's stored silver tables."""
    return Star(partial(read_silver, warehouse))


def dimension_tables(warehouse: Warehouse) -> dict[str, Table]:
    """Return the customer, seller and product dimension tables, keyed by dimension name."""
    return {member: warehouse.gold(f"dim_{member}") for member in DIMENSION_DATASETS}


def order_tables(warehouse: Warehouse) -> list[Table]:
    """Return the silver tables that the fact tables are built from."""
    return [warehouse.silver(dataset) for dataset in ORDER_DATASETS]


def with_stored_keys(warehouse: Warehouse, sales_df: DataFrame) -> DataFrame:
    """Add surrogate keys from the stored dimensions to ``sales_df``."""
    dimensions = {
        member: table.read() for member, table in dimension_tables(warehouse).items()
    }
    return with_dimension_keys(sales_df, dimensions)


def build_gold(warehouse: Warehouse) -> None:
    """Rebuild ``fact_sales`` and the three dimensions, skipping any with unchanged silver inputs.

    The fact is partitioned by purchase month, with a separate partition for null purchase times.
    """
    dim_jobs = [
        partial(_build_dimension, warehouse, member) for member in DIMENSION_DATASETS
    ]
    run_in_parallel(warehouse.spark, [partial(build_sales_fact, warehouse), *dim_jobs])


def build_sales_fact(warehouse: Warehouse) -> None:
    """Rebuild ``fact_sales`` if its silver inputs have changed."""
    fact_table = warehouse.gold("fact_sales")
    write = partial(fact_table.replace, read_stored_star(warehouse).fact_sales)
    update_if_stale(fact_table, order_tables(warehouse), write)


def _build_dimension(warehouse: Warehouse, member: str) -> None:
    table = warehouse.gold(f"dim_{member}")

    def write(metadata: CommitMetadata) -> None:
        existing_df = table.read() if table.exists() else None
        dim_df = read_stored_star(warehouse).dimension(member)
        table.replace(
            assign_keys(dim_df, f"{member}_id", f"{member}_sk", existing_df), metadata
        )

    inputs = (
        [DIMENSION_DATASETS[member]]
        if member == "product"
        else [DIMENSION_DATASETS[member], GEOLOCATION]
    )
    update_if_stale(table, [warehouse.silver(dataset) for dataset in inputs], write)


def build_marts(warehouse: Warehouse) -> None:
    """Rebuild ``fact_order_item``, ``dim_date`` and ``fact_orders`` if they are stale.

    Run this after :func:`build_gold`, whose tables it reads.
    """
    sales = warehouse.gold("fact_sales")
    dimensions = dimension_tables(warehouse).values()
    marts = {
        "fact_order_item": (
            with_stored_keys(warehouse, sales.read()),
            [sales, *dimensions],
        ),
        "dim_date": (build_date_dimension(sales.read()), [sales]),
        "fact_orders": (
            read_stored_star(warehouse).fact_orders,
            order_tables(warehouse),
        ),
    }

    def build_mart(name: str) -> None:
        table, (df, sources) = warehouse.gold(name), marts[name]
        # Rows read from the sales fact are already clustered by month.
        update_if_stale(
            table, sources, partial(table.replace, df, clustered=sales in sources)
        )

    run_in_parallel(warehouse.spark, [partial(build_mart, name) for name in marts])
