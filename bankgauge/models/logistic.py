"""Logistic regression fitted with MLlib and stored as a table of named weights.

A weights table is easy to audit and allows scoring with plain column expressions.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit

from bankgauge.functions.numeric import sum_columns, clamp
from bankgauge.models import ConvergenceError

INTERCEPT = "intercept"

# Keeps probabilities strictly between 0 and 1, and their logarithms finite.
MAX_LOG_ODDS = 30.0

MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LogisticModel:
    """Weights keyed by feature name, including ``INTERCEPT``. A missing weight counts as zero."""

    weights: Mapping[str, float]

    @classmethod
    def base_rate(cls, df: DataFrame, label: Column, weight: Column) -> "LogisticModel":
        """Fit an intercept-only model, smoothed so that neither class has zero probability."""
        negatives, positives = _class_counts(df, label, weight)
        return cls({INTERCEPT: math.log((positives + 0.5) / (negatives + 0.5))})

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Mapping[str, Column],
        label: Column,
        weight: Column,
    ) -> "LogisticModel":
        """Fit the model to a 0/1 ``label``, with ``weight`` as the number of samples per row.

        Regularisation has the weight of one sample, so it only matters when data is scarce. Falls
        back to ``base_rate`` unless both classes are present.
        """
        feature_array = array(
            *[feature.cast("double") for feature in features.values()]
        )
        training_df = df.select(
            array_to_vector(feature_array).alias("features"),
            label.cast("double").alias("label"),
            weight.cast("double").alias("weight"),
        ).persist()
        try:
            class_counts = _class_counts(training_df, col("label"), col("weight"))
            if not all(class_counts):
                return cls.base_rate(df, label, weight)
            model = LogisticRegression(
                weightCol="weight",
                regParam=1.0 / sum(class_counts),
                maxIter=MAX_ITERATIONS,
            ).fit(training_df)
        finally:
            training_df.unpersist()
        if model.summary.totalIterations >= MAX_ITERATIONS:
            raise ConvergenceError(
                f"The regression has not settled in {MAX_ITERATIONS} iterations"
            )
        coefficients = zip(features, model.coefficients.toArray().tolist())
        return cls({INTERCEPT: model.intercept, **dict(coefficients)})

    @classmethod
    def from_table(cls, weights_df: DataFrame) -> "LogisticModel":
        """Load a model from a DataFrame produced by ``to_table``."""
        return cls({row.term: row.weight for row in weights_df.collect()})

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the weights as a DataFrame with one row per term."""
        columns = {"term": list(self.weights), "weight": list(self.weights.values())}
        return spark.createDataFrame(pa.table(columns))

    def log_odds(self, features: Mapping[str, Column]) -> Column:
        """Return the predicted log odds, given an expression for each feature that has a weight."""
        terms = {INTERCEPT: lit(1.0), **features}
        return sum_columns(
            terms[name].cast("double") * weight for name, weight in self.weights.items()
        )


def sigmoid(log_odds: Column) -> Column:
    """Apply the logistic function, clamping the input so the result is never exactly 0 or 1."""
    return 1.0 / (1.0 + exp(-clamp(log_odds, -MAX_LOG_ODDS, MAX_LOG_ODDS)))


def _class_counts(df: DataFrame, label: Column, weight: Column) -> tuple[float, float]:
    """Return the weighted counts of labels 0 and 1."""
    counts = dict(df.groupBy(label.cast("int")).agg(F.sum(weight)).collect())
    return counts.get(0, 0.0), counts.get(1, 0.0)
