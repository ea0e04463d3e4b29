"""Entry points for running the warehouse pipeline end to end."""

from pyspark.sql import DataFrame

from orderloom.plans.bronze import ingest
from orderloom.plans.catalog import publish_views
from orderloom.plans.gold import build_gold, build_marts
from orderloom.plans.refresh import (
    refresh_keyed_fact,
    refresh_sales_fact,
    refresh_silver,
)
from orderloom.plans.silver import build_silver
from orderloom.plans.warehouse import Warehouse
from orderloom.quality.checks import enforce, store_gold_checks


def load_to_gold(
    landing_root: str, warehouse: Warehouse, incremental: bool = False
) -> None:
    """Load new landing files through bronze and silver into the dimensions and ``fact_sales``.

    Call it again to resume after a failure; up-to-date tables are skipped. With ``incremental``,
    changes are merged into silver and the sales facts instead of overwriting them. Both modes
    produce the same result.
    """
    ingest(landing_root, warehouse)
    if incremental:
        refresh_silver(warehouse)
        refresh_sales_fact(warehouse)
    build_silver(warehouse)
    build_gold(warehouse)


def run_warehouse(
    landing_root: str,
    warehouse: Warehouse,
    incremental: bool = False,
    *,
    database: str | None = None,
    enforce_checks: bool = False,
) -> DataFrame:
    """Run :func:`load_to_gold`, build the keyed star schema, check quality and publish SQL views.

    Returns the stored quality report. Views are created in the catalog ``database`` if provided.
    Failed checks are only recorded unless ``enforce_checks`` is set, in which case they raise
    :class:`~orderloom.quality.checks.QualityError` before any view is created.
    """
    load_to_gold(landing_root, warehouse, incremental)
    if incremental:
        refresh_keyed_fact(warehouse)
    build_marts(warehouse)
    report = store_gold_checks(warehouse)
    if enforce_checks:
        enforce(report)
    publish_views(warehouse, database)
    return report
