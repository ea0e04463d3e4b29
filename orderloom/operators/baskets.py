"""Exact market basket analysis without enumerating the product pairs of large orders.

An order of n products has n * (n - 1) / 2 pairs, so a single bulk order can dominate the cost.
Each function avoids this quadratic blowup differently, and none drops an order to do so.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from orderloom.operators.joins import hot_keys, lookup
from orderloom.operators.ranking import running_totals, top_k
from orderloom.sources.scratch import materialize, materialize_and_count

_BASKET_COLUMNS = ("order_id", "basket_size")
_PARTNERS_PER_BLOCK = 512
_STEPS_PER_CHECKPOINT = 5


def build_baskets(sales: DataFrame) -> DataFrame:
    """Materialize one row per order and distinct product, with the order's ``basket_size``."""
    items = sales.select("order_id", "product_id").dropna().distinct()
    sizes = items.groupBy("order_id").agg(count("*").alias("basket_size"))
    return materialize(lookup(items, sizes, "order_id", "inner"))


def frequent_pairs(baskets: DataFrame, min_orders: int) -> DataFrame:
    """Count ``pair_orders`` for pairs ``product_a < product_b`` in at least ``min_orders`` baskets.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). A product's ``min_orders - 1``
    largest baskets form its suffix, and the rest its prefix. The smallest basket of a frequent pair
    is in both products' prefixes, so candidates are generated from prefixes alone, and suffixes are
    only probed to complete the counts.
    """
    basket = struct("basket_size", "order_id")
    multi_item = baskets.filter(col("basket_size") > 1)
    largest_first = [desc("basket_size"), desc("order_id")]
    products = (
        top_k(multi_item, ["product_id"], largest_first, min_orders, "_place")
        .groupBy("product_id")
        .agg(sort_array(collect_list(basket)).alias("largest"))
        .filter(size("largest") == min_orders)
        .select(
            "product_id",
            col("largest")[0].alias("last_searched"),
            F.slice("largest.order_id", 2, min_orders - 1).alias("set_aside"),
        )
    )
    products = materialize(products)
    in_prefix = basket <= col("last_searched")
    prefix_items = lookup(multi_item, products, "product_id", "inner").filter(in_prefix)
    candidates = _count_cooccurrences(prefix_items)

    for side in "ab":
        renamed = products.toDF(f"product_{side}", f"last_{side}", f"set_aside_{side}")
        candidates = lookup(candidates, renamed, f"product_{side}", "inner")
    # Any shared basket not yet counted is in the suffix of the product whose prefix ends first.
    a_ends_first = col("last_a") <= col("last_b")
    suffix_orders = when(a_ends_first, col("set_aside_a")).otherwise(col("set_aside_b"))
    other_product = when(a_ends_first, col("product_b")).otherwise(col("product_a"))
    probes = candidates.select(
        "product_a",
        "product_b",
        "meetings",
        other_product.alias("product_id"),
        explode_outer(suffix_orders).alias("order_id"),
    )
    return (
        lookup(probes, multi_item, ["order_id", "product_id"])
        .groupBy("product_a", "product_b")
        .agg((F.max("meetings") + count("basket_size")).alias("pair_orders"))
        .filter(col("pair_orders") >= min_orders)
    )


def _count_cooccurrences(items: DataFrame) -> DataFrame:
    """Count the baskets in ``items`` that contain each product pair."""
    left = items.select(*_BASKET_COLUMNS, col("product_id").alias("product_a"))
    right = items.select(*_BASKET_COLUMNS, col("product_id").alias("product_b"))
    joined = _salted_basket_join(left, right, "product_b")
    pairs = joined.filter(col("product_a") < col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(count("*").alias("meetings"))


def _salted_basket_join(left: DataFrame, right: DataFrame, salt_key: str) -> DataFrame:
    """Join two DataFrames on their basket, salting large baskets to spread them across tasks."""
    num_blocks = ceil(col("basket_size") / _PARTNERS_PER_BLOCK)
    replicated = left.withColumn("block", explode(sequence(lit(0), num_blocks - 1)))
    salted = right.withColumn("block", pmod(xxhash64(salt_key), num_blocks))
    return replicated.join(salted, [*_BASKET_COLUMNS, "block"])


def neighbour_counts(baskets: DataFrame) -> DataFrame:
    """Compute ``neighbour_count``, the number of other products sharing a basket with each product.

    A product's largest basket (the ``home`` column) is counted from its size and never expanded.
    Its other baskets are merged as bitsets of 64 products per word, with the largest basket's bits
    masked out. Products are numbered by largest basket, which packs a large basket into few words.
    """
    multi_item = baskets.filter(col("basket_size") > 1)
    largest_baskets = (
        multi_item.groupBy("product_id")
        .agg(F.max(struct("basket_size", "order_id")).alias("home"))
        .select("product_id", "home.*")
        .toDF("product_id", "home_size", "home")
    )
    order_by = [desc("home_size"), "home", "product_id"]
    numbered = running_totals(largest_baskets, [], order_by, {"number": lit(1)})
    items = materialize(lookup(multi_item, numbered, "product_id", "inner"))

    bitsets = items.groupBy(
        *_BASKET_COLUMNS, shiftright("number", 6).alias("word")
    ).agg(bit_or(expr("shiftleft(1L, int(number & 63))")).alias("bits"))
    is_largest = col("order_id") == col("home")
    other_baskets = items.filter(~is_largest).select(
        *_BASKET_COLUMNS, "product_id", "home"
    )
    merged_bitsets = (
        _salted_basket_join(other_baskets, bitsets, "word")
        .groupBy("product_id", "home", "word")
        .agg(bit_or("bits").alias("bits"))
    )
    new_bits = col("bits").bitwiseAND(bitwise_not(coalesce("home_bits", lit(0))))
    masks = bitsets.drop("basket_size").toDF("home", "word", "home_bits")
    extra_counts = lookup(merged_bitsets, masks, ["home", "word"]).select(
        "product_id", bit_count(new_bits).alias("found")
    )
    base_counts = items.filter(is_largest).select(
        "product_id", (col("home_size") - 1).alias("found")
    )
    return (
        base_counts.unionByName(extra_counts)
        .groupBy("product_id")
        .agg(F.sum("found").alias("neighbour_count"))
    )


def page_rank(baskets: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each product's PageRank as ``rank_score``, weighting edges by shared basket count.

    Scores propagate from products to baskets and back, so an iteration costs one row per basket
    item. This would also add one self-loop per basket, so an extra per-product pool with a negative
    factor cancels that contribution within the same two joins.
    """
    multi_item = baskets.filter(col("basket_size") > 1).withColumn(
        "links", col("basket_size") - 1
    )
    link_weight = F.sum("links").alias("link_weight")
    products, product_count = materialize_and_count(
        multi_item.groupBy("product_id").agg(link_weight, count("*").alias("baskets"))
    )
    uniform_score = 1 / max(product_count, 1)
    basket_edges = multi_item.select("product_id", "order_id", lit(1), "links")
    corrections = products.select("product_id", "product_id", -col("baskets"), lit(0))
    pool_key = ["pool", "factor"]
    edges = materialize(
        basket_edges.union(corrections).toDF("product_id", *pool_key, "links")
    )
    hot_key_dfs = [hot_keys(edges, key) for key in ("product_id", pool_key)]
    hot_products, hot_pools = (
        None if keys is None else materialize(keys) for keys in hot_key_dfs
    )

    contribution = (col("rank_score") / col("link_weight")).alias("offer")
    score = ((1 - damping) * uniform_score + damping * F.sum("pooled")).alias(
        "rank_score"
    )
    scores = products.withColumn("rank_score", lit(uniform_score))
    for step in range(iterations):
        if step and step % _STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
        contributions = scores.select("product_id", contribution)
        pool_totals = (
            lookup(edges, contributions, "product_id", "inner", hot_products)
            .groupBy(*pool_key)
            .agg(F.sum(col("offer") * col("factor")).alias("pooled"))
        )
        incoming = lookup(edges, pool_totals, pool_key, "inner", hot_pools)
        scores = incoming.groupBy("product_id").agg(score, link_weight)
    return scores.select("product_id", "rank_score")
