"""Test trimmed centroids against a reference implementation that uses exact fractions."""

import random
from collections import defaultdict
from fractions import Fraction
from statistics import mean

import pytest

from orderloom.operators.centroids import TrimRule, trimmed_centroids
from orderloom.quality.queries import geolocation_trimmed_centroids
from orderloom.sources.literals import create_literal_df
from orderloom.sql_definitions import build_sql_query
from tests.support import assert_rows, run_sql


def reference_centroids(rows):
    groups = defaultdict(list)
    for name, *coordinates in rows:
        groups[name].append([Fraction(str(degrees)) for degrees in coordinates])
    for name, points in groups.items():
        inliers, count = points, None
        while count != len(inliers):
            count, (mean_lat, mean_lon) = len(inliers), map(mean, zip(*inliers))
            sq_dists = [
                (lat - mean_lat) ** 2 + (lon - mean_lon) ** 2 for lat, lon in inliers
            ]
            threshold = max(Fraction(1, 400), Fraction(9, 4) * mean(sq_dists))
            inliers = [
                point
                for point, sq_dist in zip(inliers, sq_dists)
                if sq_dist <= threshold
            ]
        yield name, float(mean_lat), float(mean_lon), count, len(points) - count


@pytest.mark.parametrize("points_per_task", [1000, 20, 0])
def test_trimming_is_consistent_for_large_and_small_groups(spark, points_per_task):
    rng = random.Random(0)
    rows = [("cloud", rng.gauss(-20, 0.03), rng.gauss(-40, 0.03)) for _ in range(200)]
    rows += [("cloud", 20.0, -40.0), ("cloud", -21.0, -40.0), ("single", 1.0, 2.0)]
    rows += [("on the limit", -23.1, -46.7)] * 9 + [("on the limit", -24.4, -46.7)] * 4
    points_df = create_literal_df(
        spark, rows, "name string, latitude double, longitude double"
    )
    actual_df = trimmed_centroids(points_df, "name", TrimRule(), points_per_task)
    assert_rows(actual_df, reference_centroids(rows))


@pytest.mark.parametrize("exports", ["sample", "awkward", "empty"])
def test_geolocation_centroids_match_reference(spark, request, exports):
    folder = request.getfixturevalue(exports)
    _, points = run_sql(
        f"""SELECT zip_prefix, latitude, longitude FROM ({build_sql_query("typed_points")})
        WHERE zip_prefix <> '' AND abs(latitude) <= 90 AND abs(longitude) <= 180""",
        folder,
    )
    assert_rows(
        geolocation_trimmed_centroids(spark, folder), reference_centroids(points)
    )
