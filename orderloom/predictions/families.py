"""Classification of products into category families using only their numeric attributes."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    explode,
    lit,
    log1p,
    nvl,
    pmod,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from orderloom.plans.silver import PRODUCT_MEASURES, UNASSIGNED_FAMILY
from orderloom.predictions.statistics import stable_inverse
from orderloom.sources.literals import create_literal_df
from orderloom.sources.scratch import materialize

PREDICTORS = (
    *PRODUCT_MEASURES,
    "product_photos_qty",
    "product_name_length",
    "product_description_length",
)

_MODEL_SCHEMA = """
    fold long, centre array<double>,
    families array<struct<name string, weights array<double>, bias double>>
"""


def predict_families(
    products: DataFrame, num_folds: int = 5, min_labelled: int = 50
) -> DataFrame:
    """Add ``predicted_family``, to impute unassigned families and cross-check assigned ones.

    Uses linear discriminant analysis on the logarithms of :data:`PREDICTORS`. Products are hashed
    into ``num_folds`` folds and predicted out of fold to avoid label leakage. The models need only
    per-family means and covariances, which a single aggregation computes for all folds. The
    prediction is null if there are fewer than ``min_labelled`` labelled products.
    """
    features_df = materialize(
        products.filter(col("product_id").isNotNull()).select(
            "product_id",
            "category_family",
            pmod(xxhash64("product_id"), num_folds).alias("fold"),
            array(*map(log1p, PREDICTORS)).alias("values"),
        )
    )
    feature_cols = [col("values")[i] for i in range(len(PREDICTORS))]
    feature_pairs = combinations_with_replacement(feature_cols, 2)
    # Safe to collect: one row per fold and family (about a dozen in the translation table).
    moments = (
        features_df.filter(col("category_family") != UNASSIGNED_FAMILY)
        .withColumn(
            "fold", explode(array_remove(lit(list(range(num_folds))), col("fold")))
        )
        .groupBy("fold", "category_family")
        .agg(
            count("*").alias("products"),
            array(*map(avg, feature_cols)).alias("means"),
            array(*(covar_pop(*pair) for pair in feature_pairs)).alias("covariances"),
        )
        .collect()
    )
    if sum(row.products for row in moments) < min_labelled * (num_folds - 1):
        null_family = lit(None).cast("string")
        return features_df.select(
            "product_id", "category_family", null_family.alias("predicted_family")
        )

    models = [
        (fold, *_fit_linear_discriminant([row for row in moments if row.fold == fold]))
        for fold in {row.fold for row in moments}
    ]
    centred = zip_with(
        "values", "centre", lambda value, mean: nvl(value - mean, lit(0.0))
    )

    def score_family(family: Column) -> Column:
        terms = (
            col("centred")[i] * family["weights"][i] for i in range(len(PREDICTORS))
        )
        return struct(sum(terms, family["bias"]), family["name"].alias("name"))

    best_family = array_max(transform("families", score_family))["name"]
    # Small enough to broadcast: one row per fold.
    models_df = broadcast(
        create_literal_df(products.sparkSession, models, _MODEL_SCHEMA)
    )
    return (
        features_df.join(models_df, "fold", "left")
        .withColumn("centred", centred)
        .select("product_id", "category_family", best_family.alias("predicted_family"))
    )


def _fit_linear_discriminant(moments: Sequence[Row]) -> tuple[list[float], list[tuple]]:
    """Return the overall mean, and each family's name, weights and bias for centred features."""
    priors = np.array([family.products for family in moments], dtype=float)
    priors /= priors.sum()
    means = np.ma.masked_invalid(
        np.array([family.means for family in moments], dtype=float)
    )
    overall_mean = np.ma.average(means, axis=0, weights=priors).filled(0.0)
    centred_means = (means - overall_mean).filled(0.0)

    upper = np.zeros((len(overall_mean), len(overall_mean)))
    covariances = np.array([family.covariances for family in moments], dtype=float)
    upper[np.triu_indices(len(overall_mean))] = priors @ np.nan_to_num(covariances)
    weights = centred_means @ stable_inverse(upper + np.triu(upper, 1).T)
    biases = np.log(priors) - (weights * centred_means).sum(axis=1) / 2
    names = [family.category_family for family in moments]
    return overall_mean.tolist(), list(zip(names, weights.tolist(), biases.tolist()))
