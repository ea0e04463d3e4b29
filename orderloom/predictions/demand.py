"""Weekly demand forecasts per category."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
)

from orderloom.reports.sales import with_category
from orderloom.sources.scratch import materialize

_SHARE_HALF_LIFE_WEEKS = 8


def forecast_demand(
    sales: DataFrame, products: DataFrame, start_date: date, weeks: int = 8
) -> DataFrame:
    """Forecast the items sold per category for ``weeks`` weeks from ``start_date``.

    Weekly sales of a single category are too noisy to fit a trend, so the forecast is the overall
    market trend times the category's recent market share. Only purchases before ``start_date`` are
    used for training; later ones populate ``actual_items`` for evaluation.
    """
    week = floor(datediff("purchase_date", lit(start_date)) / 7).cast("int")
    weekly_sales = materialize(
        with_category(sales, products)
        .filter(col("english_category").isNotNull() & (week < weeks))
        .groupBy("english_category", week.alias("week"))
        .agg(count("*").alias("actual_items"))
    )
    history = weekly_sales.filter(col("week") < 0)
    weekly_totals = dict(history.groupBy("week").sum("actual_items").collect())
    level, slope = _fit_market_trend(weekly_totals)

    weight = F.pow(
        0.5, (max(weekly_totals, default=0) - col("week")) / _SHARE_HALF_LIFE_WEEKS
    )
    weighted_volume = F.sum(col("actual_items") * weight)
    category_volumes = history.groupBy("english_category").agg(
        weighted_volume.alias("recent")
    )
    share = col("recent") / history.agg(weighted_volume).scalar()
    return (
        category_volumes.withColumn("week", explode(lit(list(range(weeks)))))
        .join(weekly_sales, ["english_category", "week"], "left")
        .select(
            "english_category",
            date_add(lit(start_date), col("week") * 7).alias("week_start"),
            coalesce("actual_items", lit(0)).alias("actual_items"),
            (share * greatest(level + slope * col("week"), lit(0.0))).alias(
                "forecast_items"
            ),
        )
    )


def _fit_market_trend(weekly_totals: dict[int, int]) -> tuple[float, float]:
    """Fit a Theil-Sen line to all past weeks and return its level in week 0 and its weekly slope.

    Unlike least squares, the fit is robust to a few outliers such as promotion weeks.
    """
    weeks = np.arange(min(weekly_totals, default=-1), 0)
    volumes = np.array([weekly_totals.get(week, 0) for week in weeks], dtype=float)
    i, j = np.triu_indices(len(weeks), 1)
    slope = np.median((volumes[j] - volumes[i]) / (j - i)) if len(weeks) > 1 else 0.0
    return float(np.median(volumes - slope * weeks)), float(slope)
