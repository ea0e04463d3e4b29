"""Catalog views that expose the warehouse to analysts in SQL."""

from orderloom.plans.warehouse import Warehouse
from orderloom.reports.views import BUSINESS_VIEWS
from orderloom.sources.tables import quoted

STAR_TABLES = (
    "fact_order_item",
    "dim_customer",
    "dim_seller",
    "dim_product",
    "dim_date",
)


def publish_views(warehouse: Warehouse, database: str | None = None) -> None:
    """Register star schema tables as ``gold_<table>`` and business views as ``gold_vw_<view>``.

    The views are defined in SQL over the table paths, so they store no data and always reflect the
    current table contents. Given an existing ``database``, they persist in the catalog, where any
    SQL client can query them without this library. Otherwise they are session-scoped temp views.
    """
    prefix = (
        "".join(f"{quoted(part)}." for part in database.split(".")) if database else ""
    )
    view_names = {table: f"{prefix}gold_{table}" for table in STAR_TABLES}
    queries = {
        name: warehouse.gold(table).as_sql() for table, name in view_names.items()
    }
    queries |= {
        f"{prefix}gold_vw_{view.name}": view.sql(**view_names)
        for view in BUSINESS_VIEWS
    }
    view_type = "VIEW" if database else "TEMPORARY VIEW"
    for name, query in queries.items():
        warehouse.spark.sql(f"CREATE OR REPLACE {view_type} {name} AS {query}")
