"""Test the basket operators against brute-force enumeration of each order's product pairs."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from orderloom.operators.baskets import build_baskets, frequent_pairs
from orderloom.reports.affinity import product_centrality
from orderloom.reports.queries import copurchase_product_rank
from orderloom.sources.literals import create_literal_df
from orderloom.sql_definitions import build_sql_query
from tests.support import assert_rows, run_sql

SALES_SCHEMA = "order_id string, product_id string"


def reference_pair_counts(sales):
    baskets = defaultdict(set)
    for order, product in sales:
        if product is not None:
            baskets[order].add(product)
    return Counter(
        pair for basket in baskets.values() for pair in combinations(sorted(basket), 2)
    )


def reference_centrality(sales):
    graph = defaultdict(dict)
    for (a, b), weight in reference_pair_counts(sales).items():
        graph[a][b] = graph[b][a] = weight
    totals = {product: sum(weights.values()) for product, weights in graph.items()}
    scores = {product: 1 / len(graph) for product in graph}
    for _ in range(10):
        scores = {
            product: 0.15 / len(graph)
            + 0.85
            * sum(
                scores[neighbour] * weights[neighbour] / totals[neighbour]
                for neighbour in weights
            )
            for product, weights in graph.items()
        }
    return [(product, len(graph[product]), scores[product]) for product in graph]


def make_mixed_sales():
    """Generate small and overlapping bulk orders, with duplicates and order/product ID clashes."""
    rng = random.Random(0)
    sizes = [700, 600, 600, 550, 40] + [rng.randrange(1, 7) for _ in range(300)]
    sales = [
        (f"x{order}", f"x{product}")
        for order, size in enumerate(sizes)
        for product in rng.sample(range(1500 if size > 6 else 60), size)
    ]
    return sales + sales[::7] + [("x1", None), ("alone", "loner")]


@pytest.mark.parametrize("min_orders", [1, 3, 4])
def test_frequent_pairs_are_exact(spark, min_orders):
    sales = make_mixed_sales() if min_orders > 1 else make_mixed_sales()[2400:]
    actual_df = frequent_pairs(
        build_baskets(create_literal_df(spark, sales, SALES_SCHEMA)), min_orders
    )
    assert_rows(
        actual_df,
        [
            (*pair, n)
            for pair, n in reference_pair_counts(sales).items()
            if n >= min_orders
        ],
    )


def test_centrality_is_exact_with_overlapping_bulk_orders(spark):
    sales = make_mixed_sales()
    assert_rows(
        product_centrality(create_literal_df(spark, sales, SALES_SCHEMA)),
        reference_centrality(sales),
    )


@pytest.mark.parametrize("exports", ["sample", "awkward", "empty"])
def test_product_rank_matches_reference(spark, request, exports):
    folder = request.getfixturevalue(exports)
    _, sales = run_sql(build_sql_query("basket_members"), folder)
    assert_rows(copurchase_product_rank(spark, folder), reference_centrality(sales))


def test_bulk_order_is_not_exploded_into_five_billion_pairs(spark):
    bulk_df = spark.range(100_000).selectExpr(
        "'bulk' AS order_id", "string(id) AS product_id"
    )
    small_orders = [("a", "1"), ("a", "2"), ("b", "1"), ("b", "2"), ("b", "outsider")]
    sales_df = bulk_df.union(create_literal_df(spark, small_orders, SALES_SCHEMA))
    assert_rows(frequent_pairs(build_baskets(sales_df), 3), [("1", "2", 3)])
    counts_df = (
        product_centrality(sales_df, iterations=1).groupBy("neighbour_count").count()
    )
    assert_rows(counts_df, [(99_999, 99_998), (100_000, 2), (2, 1)])
