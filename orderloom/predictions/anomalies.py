"""Sold items whose amounts, weight and distance do not fit together."""

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    log1p,
    percentile_approx,
    regr_sxx,
    regr_sxy,
    regr_syy,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from orderloom.operators.joins import lookup, lookup_null_safe
from orderloom.plans.star import FACT_KEY
from orderloom.predictions.statistics import stable_inverse
from orderloom.sources.literals import create_literal_df
from orderloom.sources.scratch import materialize

SIGNALS = ("price", "freight", "weight", "distance", "payment")

_QUARTILES = [0.25, 0.5, 0.75]
_IQR_IN_STDDEVS = 1.349
_MIN_SPREAD = 0.1
_MAX_NORMAL_DEVIATIONS = 4


def anomaly_scores(sales: DataFrame) -> DataFrame:
    """Score each item by how unusual its combination of :data:`SIGNALS` is.

    ``sales`` has each item's route, payment and product attributes. Each signal is measured against
    its category's median and quartile spread. ``anomaly_score`` is the Mahalanobis distance over
    the signals that the item has, so ordinary freight for a light item on a short route can stand
    out too. Most items score under 3; above 5 is worth a look. ``main_signal`` is the one that the
    others explain least. Without any signal the score is 0.
    """
    deviations = _robust_z_scores(sales)
    present = [col(name).isNotNull().cast("int") for name in SIGNALS]
    pattern = sum(flag * 2**place for place, flag in enumerate(present))
    # One matrix for each of the 32 combinations of present signals.
    precisions = broadcast(_precision_matrices(deviations))
    rows = deviations.withColumn("pattern", pattern).fillna(0.0, SIGNALS)
    rows = rows.join(precisions, "pattern")

    def entry(row: int, column: int) -> Column:
        return col("precision")[row * len(SIGNALS) + column]

    places = range(len(SIGNALS))
    pulls = [sum(entry(row, at) * col(SIGNALS[at]) for at in places) for row in places]
    square = sum(pull * col(name) for pull, name in zip(pulls, SIGNALS))
    surprises = [
        struct(
            try_divide(pulls[place] ** 2, entry(place, place)),
            lit(name).alias("signal"),
        )
        for place, name in enumerate(SIGNALS)
    ]
    return rows.select(
        *FACT_KEY,
        "english_category",
        sqrt(greatest(square, lit(0.0))).alias("anomaly_score"),
        when(square > 0, greatest(*surprises)["signal"]).alias("main_signal"),
    )


def _robust_z_scores(sales: DataFrame) -> DataFrame:
    """Each item's signals in robust standard deviations from its category's median."""

    def magnitude(name: str) -> Column:
        return signum(name) * log1p(F.abs(name))

    items = materialize(
        sales.select(
            *FACT_KEY,
            "english_category",
            "total_item_value",
            magnitude("item_price").alias("price"),
            magnitude("freight_cost").alias("freight"),
            magnitude("product_weight_g").alias("weight"),
            sqrt("distance_km").alias("distance"),
            magnitude("total_payment_value").alias("paid"),
        )
    )
    is_complete = F.count("total_item_value") == F.count("*")
    order_value = when(is_complete, F.sum("total_item_value"))
    owed = items.groupBy("order_id").agg(order_value.alias("owed"))
    overpaid = col("paid") - magnitude("owed")
    signals = lookup(items, owed, "order_id").withColumn("payment", overpaid)
    signals = materialize(signals.select(*FACT_KEY, "english_category", *SIGNALS))
    quartiles = signals.groupBy("english_category").agg(
        *(
            percentile_approx(name, _QUARTILES, 1000).alias(f"usual_{name}")
            for name in SIGNALS
        )
    )

    def deviation(name: str) -> Column:
        low, median, high = (col(f"usual_{name}")[place] for place in range(3))
        spread = greatest((high - low) / _IQR_IN_STDDEVS, lit(_MIN_SPREAD))
        return ((col(name) - median) / spread).alias(name)

    # Stored, the quartiles have a known size, and the items are not shuffled to meet a few rows.
    return lookup_null_safe(signals, materialize(quartiles), "english_category").select(
        *FACT_KEY, "english_category", *map(deviation, SIGNALS)
    )


def _precision_matrices(deviations: DataFrame) -> DataFrame:
    """The inverse correlation matrix of each subset of the signals, learnt from ordinary values."""
    count = len(SIGNALS)
    ordinary = [
        when(F.abs(name) < _MAX_NORMAL_DEVIATIONS, col(name)) for name in SIGNALS
    ]
    pairs = [
        try_divide(regr_sxy(a, b), sqrt(regr_sxx(a, b) * regr_syy(a, b)))
        for a, b in combinations(ordinary, 2)
    ]
    upper = np.zeros((count, count))
    upper[np.triu_indices(count, 1)] = [
        value or 0.0 for value in deviations.agg(*pairs).first()
    ]
    correlations = np.eye(count) + upper + upper.T

    rows = []
    for pattern in range(2**count):
        present = [place for place in range(count) if pattern >> place & 1]
        block = np.ix_(present, present)
        precision = np.zeros((count, count))
        precision[block] = stable_inverse(correlations[block])
        rows.append((pattern, precision.ravel().tolist()))
    return create_literal_df(
        deviations.sparkSession, rows, "pattern int, precision array<double>"
    )
