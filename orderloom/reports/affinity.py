"""Market basket analysis: co-purchased products and product centrality."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, monotonically_increasing_id

from orderloom.operators.baskets import (
    build_baskets,
    frequent_pairs,
    neighbour_counts,
    page_rank,
)
from orderloom.operators.joins import lookup
from orderloom.session import run_in_parallel
from orderloom.sources.scratch import materialize


def find_copurchase_pairs(sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that appear together in at least ``min_orders`` orders.

    ``lift`` is the ratio of observed co-purchases to those expected if the two were independent.
    """
    baskets = build_baskets(sales)
    pairs = frequent_pairs(baskets, min_orders)
    product_counts = baskets.groupBy("product_id").count()
    for side in "ab":
        order_counts = product_counts.toDF(f"product_{side}", f"orders_{side}")
        pairs = lookup(pairs, order_counts, f"product_{side}", "inner")
    total_orders = baskets.agg(count_distinct("order_id")).scalar()
    expected_orders = col("orders_a").cast("double") * col("orders_b") / total_orders
    lift = (col("pair_orders") / expected_orders).alias("lift")
    return pairs.select(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b", lift
    )


def product_centrality(
    sales: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the degree and PageRank in the co-purchase graph of each product bought with others."""
    # Encode the ids as integers to reduce shuffle size, since every step shuffles them again.
    baskets = build_baskets(sales).filter(col("basket_size") > 1)
    id_mappings = {}
    for name in ("order_id", "product_id"):
        ids = baskets.select(name).distinct()
        id_mappings[name] = materialize(
            ids.withColumn("number", monotonically_increasing_id())
        )
    for name, id_mapping in id_mappings.items():
        baskets = lookup(baskets, id_mapping, name, "inner").drop(name)
        baskets = baskets.withColumnRenamed("number", name)
    baskets = materialize(baskets)
    degrees, scores = run_in_parallel(
        sales.sparkSession,
        [
            partial(neighbour_counts, baskets),
            partial(page_rank, baskets, iterations, damping),
        ],
    )
    ranked = degrees.join(scores, "product_id").withColumnRenamed(
        "product_id", "number"
    )
    return id_mappings["product_id"].join(ranked, "number").drop("number")
