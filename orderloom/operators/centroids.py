"""Robust centroids computed by iterative outlier removal."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_prepend,
    avg,
    broadcast,
    col,
    count,
    forall,
    greatest,
    lit,
    struct,
    var_pop,
)

from orderloom.operators.joins import lookup, union_by_name
from orderloom.operators.skew import split_large_groups
from orderloom.sources.scratch import materialize_and_count

# Tolerance that prevents floating-point error from dropping a point exactly on the threshold.
_MARGIN = 1 + 1e-11

# At two doubles per point, a group of this size takes tens of megabytes in a Python worker.
_POINTS_PER_TASK = 2_000_000

# Broadcast limit, at three doubles per circle. Above it, fall back to a shuffle join.
_BROADCAST_CIRCLES = 1_000_000


@dataclass(frozen=True)
class TrimRule:
    """A point is an outlier beyond both ``min_radius`` and ``spread`` times the RMS distance."""

    min_radius: float = 0.05
    spread: float = 1.5


def trimmed_centroids(
    points: DataFrame,
    group_col: str,
    rule: TrimRule,
    points_per_task: int = _POINTS_PER_TASK,
) -> DataFrame:
    """Compute a centroid per non-null ``group_col``, dropping outliers until none remain.

    Returns ``latitude``, ``longitude``, ``kept_points`` and ``dropped_points``. A group of at most
    ``points_per_task`` points is processed in a single task. Larger groups are trimmed across the
    cluster, with the same result.
    """
    points = points.select(group_col, "latitude", "longitude").filter(
        col(group_col).isNotNull()
    )
    small, large = split_large_groups(points, group_col, points_per_task)
    centroids = _trim_locally(small, group_col, rule)
    return (
        centroids
        if large is None
        else centroids.unionByName(_trim_distributed(large, group_col, rule))
    )


def _trim_locally(points: DataFrame, group_col: str, rule: TrimRule) -> DataFrame:
    min_radius_sq = rule.min_radius**2 * _MARGIN
    spread_sq = rule.spread**2 * _MARGIN

    def trim_group(rows: pa.Table) -> pa.Table:
        lat = rows["latitude"].to_numpy()
        lon = rows["longitude"].to_numpy()
        while True:
            distances_sq = np.square(lat - lat.mean()) + np.square(lon - lon.mean())
            is_inlier = distances_sq <= max(
                min_radius_sq, spread_sq * distances_sq.mean()
            )
            if is_inlier.all():
                break
            lat, lon = lat[is_inlier], lon[is_inlier]
        return pa.table(
            {
                group_col: rows[group_col][:1],
                "latitude": [lat.mean()],
                "longitude": [lon.mean()],
                "kept_points": [len(lat)],
                "dropped_points": [len(rows) - len(lat)],
            }
        )

    count_cols = dict.fromkeys(
        ("kept_points", "dropped_points"), lit(None).cast("long")
    )
    return points.groupBy(group_col).applyInArrow(
        trim_group, points.withColumns(count_cols).schema
    )


def _trim_distributed(points: DataFrame, group_col: str, rule: TrimRule) -> DataFrame:
    """Trim outliers by repeated aggregation, without materializing the points again.

    Each pass computes a cutoff circle from a group's inliers, the points inside all previous
    circles. Only the circles are stored between passes, and converged groups are not revisited.
    """

    def contains_point(circle: Column) -> Column:
        delta_lat = col("latitude") - circle["latitude"]
        delta_lon = col("longitude") - circle["longitude"]
        return delta_lat * delta_lat + delta_lon * delta_lon <= circle["reach"]

    variance = var_pop("latitude") + var_pop("longitude")
    radius_sq = greatest(lit(rule.min_radius**2), rule.spread**2 * variance) * _MARGIN
    centre = [avg(axis).alias(axis) for axis in ("latitude", "longitude")]
    aggs = [
        struct(*centre, radius_sq.alias("reach")).alias("circle"),
        count("*").alias("kept"),
    ]

    initial_stats = points.groupBy(group_col).agg(*aggs)
    active_groups, active_count = materialize_and_count(
        initial_stats.select(
            group_col,
            array("circle").alias("circles"),
            col("kept").alias("at_first"),
            col("kept").alias("before"),
        )
    )
    has_dropped_points = col("kept") < col("before")
    results = []
    while True:
        if active_count * (len(results) + 1) <= _BROADCAST_CIRCLES:
            joined = points.join(broadcast(active_groups), group_col)
        else:
            joined = lookup(points, active_groups, group_col, "inner")
        inliers = joined.filter(forall("circles", contains_point))
        stats = inliers.groupBy(group_col).agg(*aggs).join(active_groups, group_col)
        stats, active_count = materialize_and_count(stats, has_dropped_points)
        results.append(
            stats.filter(~has_dropped_points).select(
                group_col,
                "circle.latitude",
                "circle.longitude",
                col("kept").alias("kept_points"),
                (col("at_first") - col("kept")).alias("dropped_points"),
            )
        )
        if not active_count:
            return union_by_name(results)
        active_groups = stats.filter(has_dropped_points).select(
            group_col,
            array_prepend("circles", col("circle")).alias("circles"),
            "at_first",
            col("kept").alias("before"),
        )
