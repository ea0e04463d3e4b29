"""Test the generic operators against brute-force Python reference implementations."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import asc, col, desc

from orderloom.operators.components import clusters_by_shared_value
from orderloom.operators.joins import lookup, lookup_null_safe
from orderloom.operators.keys import KeyCollisionError, assign_keys, hashed_key
from orderloom.operators.proximity import compute_proximity_stats
from orderloom.operators.ranking import exact_quantile, quantile_bands, running_totals
from orderloom.operators.shares import apportion
from orderloom.operators.versions import diff_snapshots, latest_per_key, scd1_upsert
from orderloom.sources.literals import create_literal_df
from tests.samples import FEBRUARY, JANUARY
from tests.support import assert_rows

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)
keys = st.sampled_from([None, "", "a", "B"])
values = st.sampled_from([None, -1, 0, 7])


@pytest.fixture
def many_slices(configure):
    """Disable AQE coalescing so small inputs span all shuffle partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_null_key_matches_only_in_null_safe_lookup(spark):
    df = create_literal_df(spark, [("a",), ("b",), (None,)], "key string")
    lookup_df = create_literal_df(spark, [("a", 1), (None, 2)], "key string, value int")
    assert_rows(lookup(df, lookup_df, "key"), [("a", 1), ("b", None), (None, None)])
    assert_rows(
        lookup_null_safe(df, lookup_df, "key"), [("a", 1), ("b", None), (None, 2)]
    )


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="key"):
        lookup(
            create_literal_df(spark, [(1,)], "key int"),
            create_literal_df(spark, [(1,)], "key long"),
            "key",
        )


def test_diff_snapshots_reports_changes_with_null_safe_comparison(spark):
    schema = "key string, a int, b int"
    before_df = create_literal_df(
        spark, [("same", None, 1), (None, 1, None), ("gone", None, None)], schema
    )
    after_df = create_literal_df(
        spark, [("same", None, 1), (None, None, 1), ("new", None, None)], schema
    )
    expected = [
        (None, "updated", "a,b"),
        ("gone", "deleted", None),
        ("new", "inserted", None),
    ]
    assert_rows(diff_snapshots(before_df, after_df, ["key"]), expected)


@few_examples
@given(
    st.lists(
        st.tuples(keys, values, values, st.sampled_from([JANUARY, FEBRUARY])),
        max_size=40,
    )
)
def test_latest_per_key_breaks_ties_ascending_with_nulls_last(spark, rows):
    def sort_key(row):
        return -row[3].toordinal(), [(value is None, value or 0) for value in row[1:3]]

    expected = {row[0]: row for row in sorted(rows, key=sort_key, reverse=True)}
    versions_df = create_literal_df(
        spark, rows, "key string, a int, b int, day date"
    ).repartition(3)
    assert_rows(latest_per_key(versions_df, ["key"], "day"), expected.values())


@few_examples
@given(st.dictionaries(keys, values), st.dictionaries(keys, values))
def test_upsert_matches_dict_update_and_is_idempotent(spark, stored, incoming):
    schema = "key string, value int"
    target_df, source_df = (
        create_literal_df(spark, rows.items(), schema) for rows in (stored, incoming)
    )
    upserted_df = scd1_upsert(target_df, source_df, ["key"])
    assert_rows(upserted_df, (stored | incoming).items())
    assert_rows(scd1_upsert(upserted_df, source_df, ["key"]), upserted_df)


@pytest.mark.parametrize("group", [["team"], []])
def test_running_totals_accumulate_across_partitions(spark, many_slices, group):
    rng = random.Random(0)
    teams = ["hot"] * 6 + [None, "a", "z"]
    rows = [(rng.choice(teams), i, rng.randrange(-5, 50)) for i in range(400)]
    groups = defaultdict(list)
    for row in reversed(rows):
        groups[row[0] if group else "all"].append(row)
    expected = [
        (*row, total)
        for group_rows in groups.values()
        for row, total in zip(
            group_rows, accumulate(amount for *_, amount in group_rows)
        )
    ]
    df = create_literal_df(spark, rows, "team string, at int, amount int")
    assert_rows(
        running_totals(df, group, [desc("at")], {"total": col("amount")}), expected
    )


def test_exact_quantile_uses_nearest_rank_method(spark, many_slices):
    groups = {
        "twenty": range(1, 21),
        "nineteen": range(1, 20),
        None: [5] * 95 + [6] * 5 + [None],
    }
    rows = [
        (name, value) for name, group_values in groups.items() for value in group_values
    ]
    result_df = exact_quantile(
        create_literal_df(spark, rows, "name string, v int"), ["name"], "v", 0.95, "q"
    )
    assert_rows(result_df, [("twenty", 19), ("nineteen", 19), (None, 5)])


def test_tied_values_share_lowest_quantile_band(spark, many_slices):
    amounts = [1] * 7 + [2, 5, 9]
    df = create_literal_df(spark, zip(amounts), "amount int")
    banded_df = quantile_bands(
        df, {"up": col("amount"), "down": -col("amount")}, bands=5
    )
    assert_rows(banded_df, [(1, 1, 2)] * 7 + [(2, 4, 2), (5, 5, 1), (9, 5, 1)])


@pytest.mark.parametrize("rows_per_task", [1000, 10, 0])
def test_apportion_uses_largest_remainder_method(spark, many_slices, rows_per_task):
    rng = random.Random(0)
    groups = {
        "hot": (1_000_003, [rng.randrange(4) for _ in range(300)]),
        "weightless": (100, [0, 0, 0]),
        None: (7, [1, 2]),
        "huge": (10**19 + 1, [10**18, 10**18, 3]),
    }
    rows, expected = [], []
    for name, (units, weights) in groups.items():
        effective_weights = weights if any(weights) else [1] * len(weights)
        quotas = [
            Fraction(units * weight, sum(effective_weights))
            for weight in effective_weights
        ]
        by_remainder = sorted(range(len(quotas)), key=lambda i: (-(quotas[i] % 1), i))
        rounded_up = set(by_remainder[: units - sum(map(math.floor, quotas))])
        rows += [(name, i, units, weight) for i, weight in enumerate(weights)]
        expected += [
            (name, i, math.floor(quotas[i]) + (i in rounded_up)) for i in by_remainder
        ]
    schema = "name string, at int, units decimal(28,0), weight decimal(19,0)"
    df = create_literal_df(spark, rows, schema)
    shares_df = apportion(
        df, "name", "units", "weight", asc("at"), "share", rows_per_task
    )
    assert_rows(
        [(row.name, row.at, int(row.share)) for row in shares_df.collect()], expected
    )


def test_connected_components_handle_long_chains_and_hubs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(1000, 1200), 200)
    rows = [
        (node, f"link{i + offset}") for i, node in enumerate(chain) for offset in (0, 1)
    ]
    rows += [(node, "hub") for node in range(2000, 2100)] * 2
    rows += [(rng.randrange(150), f"random{rng.randrange(120)}") for _ in range(170)]
    labels, nodes_by_value = {node: node for node, _ in rows}, defaultdict(set)
    for node, shared_value in rows:
        nodes_by_value[shared_value].add(node)
    for nodes in nodes_by_value.values():
        merged = {labels[node] for node in nodes}
        labels = {
            node: min(merged) if label in merged else label
            for node, label in labels.items()
        }
    df = create_literal_df(spark, rows, "node int, shared string")
    result_df = clusters_by_shared_value(df, "node", ["shared"])
    assert_rows(
        result_df, [(node, label) for node, label in labels.items() if node != label]
    )


def test_proximity_stats_are_exact_across_poles_and_antimeridian(spark):
    rng = random.Random(0)
    centres = [
        (89.0, 0.0),
        (89.0, 179.0),
        (10.0, 179.0),
        (10.0, -179.0),
        (-23.0, -46.0),
    ]
    coords = [
        tuple(c + rng.uniform(-1, 1) for c in rng.choice(centres)) for _ in range(300)
    ]
    targets = coords[:200] + coords[:20]
    points = [*coords[190:], (-60.0, 100.0)]

    def haversine_km(a, b):
        lat_a, lng_a, lat_b, lng_b = map(math.radians, (*a, *b))
        lng_term = (
            math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
        )
        return (
            2
            * 6371
            * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lng_term))
        )

    distances = [
        [haversine_km(point, target) for target in targets] for point in points
    ]
    expected = [
        (i, sum(d <= 100 for d in row), min(row)) for i, row in enumerate(distances)
    ]
    schema = "latitude double, longitude double"
    points_df = create_literal_df(
        spark, [(*point, i) for i, point in enumerate(points)], f"{schema}, key int"
    )
    assert_rows(
        compute_proximity_stats(
            points_df, "key", create_literal_df(spark, targets, schema), 100
        ),
        expected,
    )


def make_members(spark, count):
    return create_literal_df(
        spark, [(None,), *((f"id{i}",) for i in range(count))], "id string"
    )


def test_assign_keys_resolves_collisions_and_preserves_existing_keys(spark):
    members_df = make_members(spark, 400)
    hash_counts = Counter(
        key for (key,) in members_df.select(hashed_key("id", bits=13)).collect()
    )
    assert max(hash_counts.values()) > 1

    initial_df = assign_keys(make_members(spark, 200), "id", "sk", bits=13)
    updated_rows = assign_keys(
        members_df, "id", "sk", earlier=initial_df, bits=13
    ).collect()
    assert len({row.sk for row in updated_rows}) == len(updated_rows) == 401
    assert min(row.sk for row in updated_rows) >= 0
    assert set(initial_df.collect()) <= set(updated_rows)


def test_assign_keys_logs_rehashes_and_enforces_rehash_limit(spark, caplog):
    assign_keys(make_members(spark, 400), "id", "sk", bits=13)
    rehash_count = caplog.text.count("Rehash")
    assert (
        assign_keys(
            make_members(spark, 400), "id", "sk", rehashes=rehash_count, bits=13
        ).count()
        == 401
    )
    with pytest.raises(KeyCollisionError):
        assign_keys(make_members(spark, 400), "id", "sk", rehashes=0, bits=13)


def test_assign_keys_raises_on_unresolvable_collision(spark):
    with pytest.raises(KeyCollisionError):
        assign_keys(make_members(spark, 5), "id", "sk", rehashes=2, bits=2)
