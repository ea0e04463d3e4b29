"""Build streaming jobs by name and connect them to a CSV landing zone and a warehouse."""

from pyspark.sql import DataFrame

from orderloom.datasets import (
    CATEGORIES,
    DATASETS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    Dataset,
)
from orderloom.plans.layers import StoredLayers
from orderloom.plans.warehouse import Warehouse
from orderloom.sources.scratch import materialize
from orderloom.streaming.alerts import AnomalousItems, OverdueOrders
from orderloom.streaming.counters import (
    DailyOrderStatus,
    NegativeReviews,
    QualityMonitor,
)
from orderloom.streaming.job import StreamJob, arriving_csv
from orderloom.streaming.loads import BronzeIngest, FactJoin, ProductUpsert

_BRONZE_STREAMS = {f"bronze_{dataset.name}": dataset for dataset in DATASETS}

STREAMS = (
    "products",
    "sales",
    "order_status",
    "negative_reviews",
    "item_quality",
    "overdue_orders",
    "anomalous_items",
    *_BRONZE_STREAMS,
)


def open_stream(
    name: str, landing_root: str, warehouse: Warehouse, **options
) -> tuple[StreamJob, DataFrame]:
    """Return the job and input stream for a name in :data:`STREAMS`.

    ``options`` are passed to the file source. The job's root directory is
    ``<warehouse>/streams/<name>``. Static reference data, such as the product list, is a snapshot
    of the warehouse at call time.
    """
    spark = warehouse.spark
    layers = StoredLayers(warehouse)
    root = f"{warehouse.root}/streams/{name}"

    def read_stream(dataset: Dataset) -> DataFrame:
        return arriving_csv(spark, f"{landing_root}/{dataset.name}", dataset, **options)

    match name:
        case "products":
            tables = warehouse.silver(PRODUCTS), warehouse.bronze(PRODUCTS)
            job = ProductUpsert(
                spark, root, materialize(layers.silver(CATEGORIES)), *tables
            )
            return job, read_stream(PRODUCTS)
        case "sales":
            return FactJoin(spark, root), FactJoin.combine(
                read_stream(ORDERS), read_stream(ITEMS)
            )
        case "order_status":
            return DailyOrderStatus(spark, root), read_stream(ORDERS)
        case "negative_reviews":
            job = NegativeReviews(
                spark, root, layers.sales(), layers.dimension("product")
            )
            return job, read_stream(REVIEWS)
        case "item_quality":
            products = materialize(layers.silver(PRODUCTS).select("product_id"))
            return QualityMonitor(spark, root, products), read_stream(ITEMS)
        case "overdue_orders":
            return OverdueOrders(spark, root), read_stream(ORDERS)
        case "anomalous_items":
            job = AnomalousItems(spark, root)
            if not job.product_limits.exists():
                job.learn_baseline(layers.silver(ITEMS), layers.dimension("product"))
            return job, read_stream(ITEMS)
    dataset = _BRONZE_STREAMS[name]
    return BronzeIngest(spark, root, warehouse.bronze(dataset)), read_stream(dataset)
