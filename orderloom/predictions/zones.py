"""Delivery zones: customers clustered by location, with each centroid as a candidate hub."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, col, collect_list, struct, transform

from orderloom.functions.geo import is_valid_coordinate
from orderloom.sources.literals import create_literal_df
from orderloom.sources.scratch import materialize_and_count
from orderloom.sources.tables import Table

_CENTROID_SCHEMA = "zone_id int, zone_latitude double, zone_longitude double"


def get_geolocated_customers(customers: DataFrame) -> DataFrame:
    """Return the id and location of customers with a non-null id and valid coordinates."""
    valid_customers = customers.filter(
        col("customer_id").isNotNull() & is_valid_coordinate()
    )
    return valid_customers.select("customer_id", "latitude", "longitude")


def fit_zones(
    customers: DataFrame, centroids_table: Table, num_zones: int = 20, seed: int = 1
) -> None:
    """Fit up to ``num_zones`` centroids with k-means and save them to ``centroids_table``.

    Customers with the same zip prefix share coordinates, so clustering the distinct locations,
    weighted by customer count, minimises the same objective over far fewer rows.
    """
    locations, num_locations = materialize_and_count(
        customers.groupBy("latitude", "longitude").count()
    )
    centroids = []
    if num_locations:
        assembler = VectorAssembler(
            inputCols=["latitude", "longitude"], outputCol="features"
        )
        k_means = KMeans(k=num_zones, weightCol="count", seed=seed)
        centroids = sorted(
            map(tuple, k_means.fit(assembler.transform(locations)).clusterCenters())
        )
    rows = [(zone_id, *centroid) for zone_id, centroid in enumerate(centroids)]
    centroids_table.replace(
        create_literal_df(customers.sparkSession, rows, _CENTROID_SCHEMA)
    )


def assign_zones(customers: DataFrame, centroids_table: Table) -> DataFrame:
    """Add the nearest saved centroid to each customer, without a shuffle."""
    centroids = centroids_table.read().agg(collect_list(struct("*"))).scalar()

    def with_squared_distance(centroid: Column) -> Column:
        lat_diff = centroid["zone_latitude"] - col("latitude")
        lon_diff = centroid["zone_longitude"] - col("longitude")
        return struct(lat_diff * lat_diff + lon_diff * lon_diff, centroid.alias("zone"))

    nearest_zone = array_min(transform("centres", with_squared_distance))["zone"]
    assigned_df = customers.withColumn("centres", centroids).withColumn(
        "zone", nearest_zone
    )
    return assigned_df.select(*customers.columns, "zone.*")
