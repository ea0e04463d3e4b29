"""A generalised linear model over numeric features and tags, stored as a table and scored by joins.

A tag is a value of a multi-valued categorical feature, such as the sellers of an order. Tags are
target encoded: a tag's effect is the label's mean deviation from the global mean, shrunk towards 0
for rare tags. Effects are summed into one numeric feature per categorical column, so the regression
has only a few coefficients regardless of seller or product cardinality.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from math import log

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    stddev,
    struct,
    when,
)

from orderloom.operators.joins import lookup
from orderloom.operators.keys import make_id_shortener
from orderloom.sources.literals import create_empty_df
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Table

LABEL = "label"
PREDICTION = "prediction"

_CATEGORY_KEY = ["kind", "tag"]
_EXAMPLE_ID = "_example"
_CATEGORY_STATS_SCHEMA = "kind string, tag string, total double, examples long"
_SHRINKAGE_EXAMPLES = 20
_RIDGE_PENALTY = 1e-3
_MAX_Z_SCORE = 6.0


@dataclass(frozen=True)
class TrainingConfig:
    """The table that stores a model and the exclusive cutoff date of its training data.

    If ``retrain`` is false, the saved model is reused and training runs only if there is none.
    """

    model: Table
    cutoff: date
    retrain: bool = True

    @property
    def is_due(self) -> bool:
        """Whether the model must be trained before scoring."""
        return self.retrain or not self.model.exists()


@dataclass(frozen=True)
class Regression:
    """A model definition. With ``is_binary`` the label is 0 or 1 and predictions are probabilities.

    ``examples`` has one row per ``key`` with the numeric columns ``numbers``; nulls are imputed
    with the mean. ``details`` has any number of rows per ``key`` with the categorical columns
    ``tags``.
    """

    key: str
    numbers: tuple[str, ...]
    tags: tuple[str, ...] = ()
    is_binary: bool = False

    def train(
        self, model: Table, examples: DataFrame, details: DataFrame | None = None
    ) -> None:
        """Train on the examples with a non-null ``label`` and overwrite the saved ``model``.

        The table's rows hold the per-tag statistics and its commit metadata holds the coefficients.
        """
        train_df = examples.filter(col(LABEL).isNotNull()).select(
            self.key, *self.numbers, LABEL
        )
        tag_stats = create_empty_df(model.spark, _CATEGORY_STATS_SCHEMA)
        if self.tags:
            train_df, tag_stats = self._learn_tags(train_df, details)
        model.replace(tag_stats, self._fit(materialize(train_df.drop(self.key))))

    def predict(
        self, model: Table, examples: DataFrame, details: DataFrame | None = None
    ) -> DataFrame:
        """Add the saved model's ``prediction``, which is never null, to every example.

        The result uses a snapshot of the model, so retraining does not affect it.
        """
        tag_stats = model.read()
        params = model.version().notes
        features_df = examples
        if self.tags:
            tags = self._tags(self._as_text(details), self.key)
            matched_tags = lookup(tags, materialize(tag_stats), _CATEGORY_KEY, "inner")
            effect = _smoothed_effect(col("total"), col("examples"))
            features_df = self._with_effects(examples, matched_tags, effect, self.key)
        linear_predictor = lit(params["intercept"])
        for name, term in params["terms"].items():
            linear_predictor += _standardised(name, term) * term["weight"]
        prediction = (
            1 / (1 + exp(-linear_predictor)) if self.is_binary else linear_predictor
        )
        return features_df.select(*examples.columns, prediction.alias(PREDICTION))

    def _learn_tags(
        self, train_df: DataFrame, details: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Fit the target encoding and return the encoded examples and the per-tag statistics."""
        # Tags are shuffled several times, so use numeric surrogates for them and the example key.
        details, tag_names = self._shortened(self._as_text(details))
        train_df = materialize(
            train_df.withColumn(_EXAMPLE_ID, monotonically_increasing_id())
        )
        centred_label = col(LABEL) - train_df.agg(avg(LABEL)).scalar()
        labels = train_df.select(self.key, _EXAMPLE_ID, centred_label.alias("excess"))
        labelled_details = lookup(details, labels, self.key, "inner")
        example_tags = materialize(self._tags(labelled_details, _EXAMPLE_ID, "excess"))
        agg_exprs = [F.sum("excess").alias("total"), count("*").alias("examples")]
        tag_stats = materialize(example_tags.groupBy(*_CATEGORY_KEY).agg(*agg_exprs))
        # Leave-one-out encoding: exclude each example from its tags' statistics, as in scoring.
        loo_effect = _smoothed_effect(col("total") - col("excess"), col("examples") - 1)
        tags = lookup(example_tags, tag_stats, _CATEGORY_KEY, "inner")
        named_stats = tag_stats.join(tag_names, "tag").selectExpr(
            "kind", "name AS tag", "total", "examples"
        )
        return (
            self._with_effects(train_df, tags, loo_effect, _EXAMPLE_ID).drop(
                _EXAMPLE_ID
            ),
            named_stats,
        )

    def _as_text(self, details: DataFrame) -> DataFrame:
        return details.select(
            self.key, *(col(tag_col).cast("string") for tag_col in self.tags)
        )

    def _shortened(self, details: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return ``details`` with short tags, and a mapping from short ``tag`` to full ``name``."""
        tag_names = materialize(
            details.select(explode(array(*self.tags)).alias("name")).distinct()
        )
        shorten_id = make_id_shortener(tag_names, "name")
        details = details.withColumns(
            {tag_col: shorten_id(tag_col) for tag_col in self.tags}
        )
        return details, tag_names.withColumn("tag", shorten_id("name"))

    def _tags(self, details: DataFrame, key: str, *extra_cols: str) -> DataFrame:
        tags = details.unpivot([key, *extra_cols], list(self.tags), *_CATEGORY_KEY)
        return tags.dropna(subset=[key, "tag"]).distinct()

    def _with_effects(
        self, examples: DataFrame, tags: DataFrame, effect: Column, key: str
    ) -> DataFrame:
        effect_cols = [f"{tag_col}_effect" for tag_col in self.tags]
        agg_exprs = [
            F.sum(when(col("kind") == tag_col, effect)) for tag_col in self.tags
        ]
        effects = tags.groupBy(key).agg(*agg_exprs).toDF(key, *effect_cols)
        return examples.join(effects, key, "left").fillna(0.0, effect_cols)

    def _fit(self, df: DataFrame) -> dict:
        """Fit and return the intercept and each non-constant feature's mean, stddev and weight."""
        column_stats = (
            df.agg(*map(_scaling_stats, df.columns)).first().asDict(recursive=True)
        )
        label_stats = column_stats.pop(LABEL)
        terms = {
            name: stats
            for name, stats in column_stats.items()
            if (stats["spread"] or 0) > 1e-9
        }
        if not (terms and label_stats["spread"]):
            return {"intercept": self._constant(label_stats["mean"]), "terms": {}}

        scaled = df.withColumns(
            {name: _standardised(name, term) for name, term in terms.items()}
        )
        vectors = VectorAssembler(
            inputCols=list(terms), outputCol="features"
        ).transform(scaled)
        family = "binomial" if self.is_binary else "gaussian"
        estimator = GeneralizedLinearRegression(
            family=family, regParam=_RIDGE_PENALTY, tol=1e-3
        )
        fitted_model = estimator.fit(vectors)
        for term, weight in zip(terms.values(), fitted_model.coefficients):
            term["weight"] = float(weight)
        return {"intercept": fitted_model.intercept, "terms": terms}

    def _constant(self, mean_label: float | None) -> float:
        """Return the intercept of an intercept-only model, or 0 if there is no mean label."""
        if mean_label is None or not self.is_binary:
            return mean_label or 0.0
        positive_rate = min(max(mean_label, 0.001), 0.999)
        return log(positive_rate / (1 - positive_rate))


def _smoothed_effect(total: Column, num_examples: Column) -> Column:
    return total / (num_examples + _SHRINKAGE_EXAMPLES)


def _scaling_stats(name: str) -> Column:
    return struct(avg(name).alias("mean"), stddev(name).alias("spread")).alias(name)


def _standardised(name: str, stats: Mapping[str, float]) -> Column:
    """Compute the z-score from training statistics, clipped to limit the influence of outliers."""
    z_score = coalesce((col(name) - stats["mean"]) / stats["spread"], lit(0.0))
    return least(greatest(z_score, lit(-_MAX_Z_SCORE)), lit(_MAX_Z_SCORE))
