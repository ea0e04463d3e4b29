"""Reports on negative review drivers and trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

from orderloom.functions.dates import days_between, month_number
from orderloom.functions.measures import is_negative_review, fraction_where
from orderloom.operators.joins import lookup
from orderloom.operators.ranking import top_k
from orderloom.plans.star import mean_review_scores
from orderloom.sources.scratch import materialize


def scores_by_lateness(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate order review scores by days past the estimated delivery; negative means early."""
    is_negative = is_negative_review("avg_review_score")
    days_late = days_between("est_delivery_date", "delivered_at")
    return (
        orders.join(mean_review_scores(reviews), "order_id")
        .filter(days_late.isNotNull() & is_negative.isNotNull())
        .groupBy(days_late.alias("days_late"))
        .agg(
            count("*").alias("order_count"),
            avg("avg_review_score").alias("avg_review_score"),
            count_if(is_negative).alias("negative_orders"),
            fraction_where(is_negative).alias("negative_share"),
        )
    )


def top_negative_review_increases(negative_counts: DataFrame, k: int = 3) -> DataFrame:
    """Return each month's top ``k`` categories by month-over-month increase in negative reviews.

    ``negative_counts`` is the output of the month-over-month view. Unlike in that view, a month
    without negative reviews counts as zero. The earliest month has no baseline and is excluded.
    """
    categorized = negative_counts.filter(col("english_category").isNotNull())
    counts = materialize(
        categorized.select("year_month", "english_category", "negative_review_count")
    )
    month = month_number("year_month")
    prev_month_window = (
        Window.partitionBy("english_category").orderBy(month).rangeBetween(-1, -1)
    )
    previous_count = coalesce(
        F.sum("negative_review_count").over(prev_month_window), lit(0)
    )
    increases = (
        counts.withColumn("previous_count", previous_count)
        .withColumn("increase", col("negative_review_count") - col("previous_count"))
        .filter(col("increase") > 0)
        .filter(col("year_month") > counts.agg(F.min("year_month")).scalar())
    )
    order_by = [desc("increase"), "english_category"]
    return top_k(increases, ["year_month"], order_by, k, "rise_rank").select(
        "year_month", "rise_rank", *increases.columns[1:]
    )


def negative_word_odds_ratios(
    reviews: DataFrame, sales: DataFrame, threshold: int = 5
) -> DataFrame:
    """Compute each word's odds ratio of appearing in negative versus other reviews, per category.

    ``reviews`` holds the latest reviews with their comments, and ``sales`` has each item's
    category. Only words in more than ``threshold`` of a category's comments are included. A review
    counts once per distinct word and category of its order. Adding 0.5 to every count (the
    Haldane-Anscombe correction) keeps the ratio finite.
    """
    words = regexp_extract_all("review_comment", lit(r"[\p{L}\p{M}]+"), 0)
    tokenized = reviews.filter(col("review_comment").rlike(r"[\p{L}\p{M}]")).select(
        "order_id",
        is_negative_review("review_score").alias("is_negative"),
        array_distinct(transform(words, lambda word: lower(word))).alias("words"),
    )
    categories = sales.select("order_id", "english_category").dropna().distinct()
    # Append a null sentinel to each review so the same aggregation also yields category totals.
    counts = materialize(
        lookup(
            tokenized.filter(col("is_negative").isNotNull()),
            categories,
            "order_id",
            "inner",
        )
        .withColumn("word", explode(array_append("words", None)))
        .groupBy("english_category", "word")
        .agg(
            count_if("is_negative").alias("negative_reviews"),
            count_if(~col("is_negative")).alias("other_reviews"),
        )
    )
    totals = (
        counts.filter(isnull("word"))
        .drop("word")
        .toDF("english_category", "negative", "other")
    )
    is_frequent = col("negative_reviews") + col("other_reviews") > threshold

    def compute_odds(label: str) -> Column:
        return (col(f"{label}_reviews") + 0.5) / (
            col(label) - col(f"{label}_reviews") + 0.5
        )

    return lookup(
        counts.dropna().filter(is_frequent), totals, "english_category", "inner"
    ).select(
        *counts.columns,
        (compute_odds("negative") / compute_odds("other")).alias("odds_ratio"),
    )
