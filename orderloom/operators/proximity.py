"""Exact geospatial radius counts and nearest-neighbour distances without a cross join.

Targets are indexed in a hierarchical grid of cubes. The search for each point descends from the
root cube to individual targets. Cubes entirely within the radius are counted in bulk, and only
cubes that cross the radius boundary or may contain the nearest target are expanded.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

from orderloom.functions.geo import EARTH_RADIUS_KM
from orderloom.operators.joins import lookup
from orderloom.sources.scratch import materialize

_AXES = ("x", "y", "z")
# The root cube contains the whole globe.
_CUBE_SIDES_KM = (12_800, 1_600, 200, 25, 3.125)


def compute_proximity_stats(
    points: DataFrame, key: str, targets: DataFrame, radius_km: float
) -> DataFrame:
    """Compute ``nearby``, the target count within ``radius_km``, and ``nearest_km`` per ``key``.

    Both inputs must have a valid ``latitude`` and ``longitude``, and ``points`` must have one row
    per key. Returns no rows if ``targets`` is empty.
    """
    locations = materialize(targets.groupBy(*_cartesian_position()).count())
    cubes = [
        array(*(floor((col(axis) + EARTH_RADIUS_KM) / side) * 1.0 for axis in _AXES))
        for side in _CUBE_SIDES_KM
    ]
    offsets = [
        (col(f"low_{axis}") - col(axis), col(axis) - col(f"high_{axis}"))
        for axis in _AXES
    ]
    min_km = _chord_to_arc_km(
        [greatest(below, above, lit(0.0)) for below, above in offsets]
    )
    max_km = _chord_to_arc_km([least(below, above) for below, above in offsets])
    point_window = Window.partitionBy(key)

    candidates = points.select(key, *_cartesian_position()).withColumns(
        {"cube": cubes[0], "is_counted": lit(False), "nearby": lit(0)}
    )
    for parent, child in pairwise([*cubes, array(*_AXES)]):
        bounding_boxes = locations.groupBy(
            parent.alias("cube"), child.alias("inner")
        ).agg(
            F.sum("count").alias("targets"),
            *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
            *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
        )
        is_inside = col("most_km") <= radius_km
        increment = when(is_inside & ~col("is_counted"), col("targets")).otherwise(0)
        crosses_radius = ~col("is_counted") & (col("least_km") <= radius_km)
        candidates = (
            lookup(candidates, bounding_boxes, "cube", "inner")
            .withColumns({"least_km": min_km, "most_km": max_km})
            .select(
                key,
                *_AXES,
                "least_km",
                col("inner").alias("cube"),
                (col("is_counted") | is_inside).alias("is_counted"),
                (col("nearby") + F.sum(increment).over(point_window)).alias("nearby"),
                F.min("most_km").over(point_window).alias("nearest_km"),
            )
            .filter(crosses_radius | (col("least_km") <= col("nearest_km")))
        )
    return candidates.select(key, "nearby", "nearest_km").distinct()


def _cartesian_position() -> list[Column]:
    """Convert latitude and longitude to Earth-centred Cartesian coordinates in kilometres."""
    lat = radians("latitude")
    lon = radians("longitude")
    unit_vector = cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)
    return [
        (EARTH_RADIUS_KM * coord).alias(axis) for axis, coord in zip(_AXES, unit_vector)
    ]


def _chord_to_arc_km(offsets: list[Column]) -> Column:
    """Convert a chord, given as per-axis offsets, to a great-circle distance."""
    chord = sqrt(sum(offset * offset for offset in offsets))
    return 2 * EARTH_RADIUS_KM * asin(least(chord / (2 * EARTH_RADIUS_KM), lit(1.0)))
