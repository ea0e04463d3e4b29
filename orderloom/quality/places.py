"""Auditing and repairing the sampled geolocation data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    min_by,
    struct,
)

from orderloom.functions.geo import is_valid_coordinate
from orderloom.operators.centroids import TrimRule, trimmed_centroids
from orderloom.operators.components import clusters_by_shared_value
from orderloom.operators.joins import lookup, union_by_name
from orderloom.sources.scratch import materialize


def address_overrides(
    parties: Mapping[str, DataFrame], geolocation: DataFrame
) -> DataFrame:
    """Count addresses whose zip prefix lookup has no match or returns a different city or state.

    ``parties`` maps ``customer`` and ``seller`` to their silver DataFrames.
    """
    addresses = [
        df.select(
            lit(party).alias("party_type"),
            col(f"{party}_zip_prefix").alias("zip_prefix"),
            col(f"{party}_city").alias("own_city"),
            col(f"{party}_state").alias("own_state"),
        )
        for party, df in parties.items()
    ]
    return (
        lookup(
            union_by_name(addresses),
            geolocation.withColumn("matched", lit(True)),
            "zip_prefix",
        )
        .groupBy("party_type", "own_state")
        .agg(
            count("*").alias("record_count"),
            count_if(isnull("matched")).alias("unmatched_count"),
            count_if(col("own_city") != col("city")).alias("city_overrides"),
            count_if(col("own_state") != col("state")).alias("state_overrides"),
        )
    )


def _is_non_empty(name: str) -> Column:
    return col(name) != ""


def build_city_name_mapping(points: DataFrame) -> DataFrame:
    """Map each city spelling to the most frequent spelling in its cluster.

    Clusters are connected components of spellings that share a zip prefix within the same state.
    """
    complete = points.filter(
        _is_non_empty("zip_prefix") & _is_non_empty("city") & _is_non_empty("state")
    )
    samples = materialize(complete.groupBy("state", "zip_prefix", "city").count())
    samples = samples.withColumn("place", struct("state", "city"))
    clusters = clusters_by_shared_value(samples, "place", ["state", "zip_prefix"])
    spellings = (
        samples.groupBy("place")
        .agg(F.sum("count").alias("sample_count"))
        .join(clusters, "place", "left")
        .withColumn("cluster", coalesce("cluster.city", "place.city"))
        .select("place.*", "sample_count", "cluster")
    )
    most_frequent = min_by("city", struct(-col("sample_count"), "city"))
    canonical_names = spellings.groupBy("state", "cluster").agg(
        most_frequent.alias("standard_city"), count("*").alias("cluster_size")
    )
    return lookup(spellings, canonical_names, ["state", "cluster"], "inner").drop(
        "cluster"
    )


def compute_trimmed_centroids(
    points: DataFrame, rule: TrimRule = TrimRule()
) -> DataFrame:
    """Compute a centroid per zip prefix from valid coordinates, iteratively trimming outliers."""
    # Materialize first to avoid re-parsing the coordinates in every filter and iteration.
    parsed = materialize(points.select("zip_prefix", "latitude", "longitude"))
    return trimmed_centroids(
        parsed.filter(_is_non_empty("zip_prefix") & is_valid_coordinate()),
        "zip_prefix",
        rule,
    )
