"""Top-k product recommendations per buyer."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    datediff,
    desc,
    explode,
    floor,
    isnull,
    least,
    lit,
    sequence,
    when,
)

from orderloom.operators.joins import lookup
from orderloom.operators.ranking import running_totals, top_k
from orderloom.operators.skew import split_large_groups
from orderloom.reports.buyers import BUYER_KEY, with_buyer
from orderloom.sources.scratch import materialize

_HALF_LIFE_DAYS = 180
_PRIOR_PURCHASES = 3
_ALL_CATEGORIES = "*"
_PAGE_SIZE = 16
_PAGES_PER_TASK = 65_536
_OFFERS_PER_TASK = 1_000_000


def recommend(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    cutoff: date,
    k: int = 10,
) -> DataFrame:
    """For each buyer before ``cutoff``, return the top ``k`` products that only others have bought.

    Buyers tend to buy again from the same categories, so a product's score is its recent popularity
    multiplied by the buyer's affinity for its category relative to all buyers.

    The top ``k`` is exact without a cross join of buyers and products. Products are ranked by
    popularity in candidate pools (the ``shelf`` column): one per category and one for the whole
    catalogue. A buyer who has purchased ``n`` products from a pool needs only its top ``n + k``,
    since at least ``k`` of those are eligible and outrank the rest.
    """
    purchases = materialize(_weighted_purchases(sales, customers, products, cutoff))
    popularity = purchases.groupBy("product_id", "category").agg(
        F.sum("recency").alias("popularity")
    )
    popularity_order = [desc("popularity"), "product_id"]
    pool_products = popularity.withColumn("shelf", _explode_candidate_pools())
    pools = running_totals(
        pool_products, ["shelf"], popularity_order, {"place": lit(1)}
    )
    pool_totals = pools.groupBy("shelf").agg(
        F.sum("popularity").alias("shelf_popularity")
    )
    pools = lookup(pools, pool_totals, "shelf", "inner").withColumn(
        "page", _page_index(col("place"))
    )

    prior = _PRIOR_PURCHASES / purchases.agg(F.sum("recency")).scalar()
    regular_df, skewed_df = split_large_groups(purchases, BUYER_KEY)
    ranked_df = _rank_candidates(regular_df, pools, prior, k, [BUYER_KEY])
    if skewed_df is None:
        return ranked_df
    return ranked_df.union(
        _rank_candidates(skewed_df, pools, prior, k, [BUYER_KEY, "product_id"])
    )


def _rank_candidates(
    purchases: DataFrame,
    pools: DataFrame,
    prior: Column,
    k: int,
    partition_cols: list[str],
) -> DataFrame:
    """Rank candidates for each buyer in ``purchases``, repartitioning them by ``partition_cols``.

    Spark would size partitions from the input rows, which the candidates far outnumber. The count
    is therefore set explicitly: each purchase yields its own row plus at most ``k + 1`` candidates
    per pool.
    """
    min_partitions = purchases.count() * (2 * k + 3) // _OFFERS_PER_TASK + 1
    num_partitions = max(
        min_partitions, purchases.sparkSession.sparkContext.defaultParallelism
    )
    buyer_pools = purchases.select(BUYER_KEY, _explode_candidate_pools().alias("shelf"))
    buyer_pools = buyer_pools.groupBy(BUYER_KEY, "shelf").agg(count("*").alias("owns"))
    max_rank = col("owns") + k
    is_category = col("shelf") != _ALL_CATEGORIES
    affinity = when(is_category, col("owns") / col("shelf_popularity")).otherwise(0)
    score = col("popularity") * (affinity + prior)
    scored_products = (
        lookup(
            _explode_pages(buyer_pools, _page_index(max_rank)),
            pools,
            ["shelf", "page"],
            "inner",
        )
        .filter(col("place") <= max_rank)
        .select(BUYER_KEY, "product_id", score.alias("score"))
    )
    # Deduplicate across pools, keeping the higher score. A null score marks a purchased product.
    candidates = (
        scored_products.unionByName(
            purchases.select(BUYER_KEY, "product_id"), allowMissingColumns=True
        )
        .repartition(num_partitions, *partition_cols)
        .groupBy(BUYER_KEY, "product_id")
        .agg(F.max("score").alias("score"), bool_or(isnull("score")).alias("is_owned"))
        .filter(~col("is_owned"))
    )
    ranked_df = top_k(
        candidates, [BUYER_KEY], [desc("score"), "product_id"], k, "recommendation_rank"
    )
    return ranked_df.select(BUYER_KEY, "recommendation_rank", "product_id")


def _weighted_purchases(
    sales: DataFrame, customers: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Return each buyer's distinct products with their category and a time-decayed weight.

    Weights are integers so that their sums, and hence the ranking, do not depend on row order.
    """
    history = sales.filter(
        (col("purchase_date") < cutoff) & col("product_id").isNotNull()
    )
    age_days = datediff(lit(cutoff), F.max("purchase_date"))
    recency = floor(1000 * F.pow(0.5, age_days / _HALF_LIFE_DAYS)) + 1
    purchases = (
        with_buyer(history, customers)
        .groupBy(BUYER_KEY, "product_id")
        .agg(recency.alias("recency"))
    )
    category = concat_ws(":", lit("category"), "source_category").alias("category")
    enriched_df = lookup(
        purchases, products.select("product_id", "source_category"), "product_id"
    )
    return enriched_df.select(BUYER_KEY, "product_id", category, "recency")


def _explode_candidate_pools() -> Column:
    return explode(array("category", lit(_ALL_CATEGORIES)))


def _page_index(place: Column) -> Column:
    return floor((place - 1) / _PAGE_SIZE)


def _explode_pages(buyer_pools: DataFrame, last_page: Column) -> DataFrame:
    """Explode each row into one per page up to ``last_page``, splitting long ranges among tasks."""
    chunk_starts = sequence(lit(0), last_page, lit(_PAGES_PER_TASK))
    chunk_pages = sequence(
        "start", least(col("start") + _PAGES_PER_TASK - 1, last_page)
    )
    chunks = buyer_pools.withColumn("start", explode(chunk_starts)).repartition(
        BUYER_KEY, "start"
    )
    return chunks.withColumn("page", explode(chunk_pages))
