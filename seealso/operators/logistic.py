"""Logistic regression on a few numeric columns, with weights that can be stored as a table."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seealso.sources.scratch import materialize

log = logging.getLogger(__name__)

WEIGHTS_SCHEMA = "feature string, weight double"
MAX_STEPS = 500

_INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model: an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def to_rows(self, spark: SparkSession) -> DataFrame:
        coefficients = {_INTERCEPT: self.intercept, **self.weights}
        weights = F.create_map(
            *(F.lit(x) for entry in coefficients.items() for x in entry)
        )
        return spark.tvf.explode(weights).toDF("feature", "weight")

    @classmethod
    def from_rows(cls, df: DataFrame) -> LogisticModel:
        weights = dict(df.select("feature", "weight").collect())
        return cls(weights.pop(_INTERCEPT), weights)


def fit_logistic(
    examples: DataFrame,
    feature_columns: Sequence[str],
    label_column: str,
    penalty: float,
    tolerance: float = 1e-5,
) -> LogisticModel:
    """Fit an L2-regularized logistic regression on unscaled features.

    Minimizes the mean log loss plus ``penalty`` times the squared weights. Duplicate examples are
    first aggregated into weighted rows. If the boolean ``label_column`` is constant, the model
    predicts that value with probability 1.
    """
    weighted = examples.groupBy(
        *feature_columns, F.col(label_column).cast("double").alias("label")
    ).count()
    weighted = materialize(weighted)
    min_label, max_label = weighted.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return LogisticModel(
            math.inf if max_label else -math.inf, dict.fromkeys(feature_columns, 0.0)
        )

    estimator = LogisticRegression(
        weightCol="count",
        regParam=2 * penalty,
        standardization=False,
        tol=tolerance,
        maxIter=MAX_STEPS,
    )
    model = estimator.fit(
        weighted.withColumn("features", array_to_vector(F.array(*feature_columns)))
    )
    if model.summary.totalIterations >= MAX_STEPS:
        log.warning("the weights had not settled after %d steps", MAX_STEPS)
    return LogisticModel(
        model.intercept, dict(zip(feature_columns, map(float, model.coefficients)))
    )
