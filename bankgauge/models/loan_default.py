"""Predict the probability that a loan is non-performing from its terms and similar loans' outcomes.

Numeric features feed a logistic regression trained on buckets of similar loans. Product, region
and lender are free text with unbounded cardinality, so they are target encoded in stored tables:
each value's effect compares observed defaults with those otherwise predicted, shrunk towards zero.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    log,
    log10,
    lower,
    replace,
    rint,
    trim,
    when,
)

from bankgauge.functions.numeric import sum_columns, clamp, has_variation
from bankgauge.models.logistic import LogisticModel, sigmoid
from bankgauge.operators.joins import broadcast_or_salted_join
from bankgauge.session import checkpointed
from bankgauge.sources.warehouse import Warehouse

WEIGHTS_TABLE = "loan_default_weights"

# Maps each categorical column to its effects table, in fitting order.
EFFECT_TABLES = {
    "product": "loan_default_product_effects",
    "region": "loan_default_region_effects",
    "bank": "loan_default_lender_effects",
}
CATEGORIES = ("product", "region")

# Smoothing pseudo-count added to the observed and expected counts of defaults and non-defaults.
PRIOR_DEFAULTS = 6.0

# Centring on a typical rate keeps the two rate features nearly uncorrelated.
TYPICAL_RATE_PCT = 8.0

LONG_TERM_YEARS = (10, 30)
ROC_STEPS_PER_LOG_ODDS = 1_000


@dataclass(frozen=True)
class DefaultModel:
    """A logistic model of loan terms, plus a table of log-odds effects per categorical column."""

    terms: LogisticModel
    effects: Mapping[str, DataFrame]

    @classmethod
    def train(cls, loans: DataFrame, warehouse: Warehouse) -> "DefaultModel":
        """Fit the model on cleaned loans with ``is_npa`` as the label, and save it."""
        features_df = _with_loan_features(loans).withColumn("loans", lit(1))
        buckets = checkpointed(_aggregate_cells(features_df))
        model = cls(_fit_terms(buckets), {})
        warehouse.replace(WEIGHTS_TABLE, model.terms.to_table(warehouse.spark))
        for column, table in EFFECT_TABLES.items():
            scored = model._with_log_odds(
                buckets if column in CATEGORIES else features_df
            )
            effects = warehouse.replace(table, _estimate_effects(scored, column))
            model = cls(model.terms, {**model.effects, column: effects})
        return model

    @classmethod
    def load(cls, warehouse: Warehouse) -> "DefaultModel":
        """Load the model that ``train`` last saved to the warehouse."""
        terms = LogisticModel.from_table(warehouse.table(WEIGHTS_TABLE))
        return cls(
            terms,
            {column: warehouse.table(name) for column, name in EFFECT_TABLES.items()},
        )

    def score(self, loans: DataFrame) -> DataFrame:
        """Add ``npa_probability``. Unseen and null categories get a zero (average) effect."""
        return self._with_log_odds(_with_loan_features(loans)).select(
            *loans.columns, sigmoid(col("log_odds")).alias("npa_probability")
        )

    def _with_log_odds(self, features_df: DataFrame) -> DataFrame:
        effect_cols = [col(f"{column}_effect") for column in self.effects]
        log_odds = sum_columns([self.terms.log_odds(_features()), *effect_cols])
        return _with_effects(features_df, self.effects).withColumn("log_odds", log_odds)


def evaluate(scored: DataFrame) -> DataFrame:
    """Return one row with the loan count, default count, ROC AUC and log loss.

    The ROC curve is computed over narrow log-odds bins to avoid sorting individual loans.
    The AUC is null unless both classes are present.
    """
    probability = col("npa_probability")
    is_npa = col("is_npa")
    score_bin = rint(log(probability / (1.0 - probability)) * ROC_STEPS_PER_LOG_ODDS)
    roc_auc = BinaryClassificationEvaluator(
        rawPredictionCol="step", labelCol="is_npa", weightCol="count", numBins=0
    ).evaluate(scored.groupBy(score_bin.alias("step"), is_npa).count())
    return scored.agg(
        count("*").alias("scored_loans"),
        count_if(is_npa == 1).alias("npa_loans"),
        when(has_variation(is_npa), roc_auc).alias("roc_area"),
        avg(-log(when(is_npa == 1, probability).otherwise(1.0 - probability))).alias(
            "log_loss"
        ),
    )


def _with_loan_features(loans: DataFrame) -> DataFrame:
    def normalise_text(name: str) -> Column:
        return lower(trim(replace(name, lit("\N{NO-BREAK SPACE}"), lit(" "))))

    return loans.withColumns(
        {
            "product": normalise_text("loan_type"),
            "region": normalise_text("loan_region"),
            "rate": col("interest_rate"),
            "size": clamp(log10("amount"), 2.0, 9.0),
            "is_long": coalesce(
                col("tenor_years").between(*LONG_TERM_YEARS), lit(False)
            ),
        }
    )


def _aggregate_cells(features_df: DataFrame) -> DataFrame:
    """Aggregate loans per product and region into buckets 0.5 wide in interest rate and in log10
    amount. Each bucket is identified by its minimum ``loan_id``."""
    bins = [floor(col(name) * 2).alias(f"{name}_bin") for name in ("rate", "size")]
    return features_df.groupBy(*CATEGORIES, "is_long", "is_npa", *bins).agg(
        F.min("loan_id").alias("loan_id"),
        count("*").alias("loans"),
        *[avg(name).alias(name) for name in ("rate", "size")],
    )


def _fit_terms(buckets: DataFrame) -> LogisticModel:
    """Fit the loan term weights, controlling for initial category effects to limit confounding."""
    label, weight = col("is_npa"), col("loans")
    base_rate = LogisticModel.base_rate(buckets, label, weight)
    baseline_df = buckets.withColumn("log_odds", base_rate.log_odds({}))
    initial_effects = {
        column: _estimate_effects(baseline_df, column) for column in CATEGORIES
    }
    controls = {column: col(f"{column}_effect") for column in CATEGORIES}
    model = LogisticModel.fit(
        _with_effects(buckets, initial_effects), _features() | controls, label, weight
    )
    return LogisticModel(
        {
            term: coef
            for term, coef in model.weights.items()
            if term not in initial_effects
        }
    )


def _estimate_effects(scored: DataFrame, column: str) -> DataFrame:
    """Estimate each category's log odds ratio of observed defaults to those ``log_odds`` predicts."""

    def smoothed_log_odds(default_prob: Column) -> Column:
        positives, negatives = (
            F.sum(col("loans") * prob) for prob in (default_prob, 1 - default_prob)
        )
        return log((positives + PRIOR_DEFAULTS) / (negatives + PRIOR_DEFAULTS))

    effect = smoothed_log_odds(col("is_npa")) - smoothed_log_odds(
        sigmoid(col("log_odds"))
    )
    return (
        scored.dropna(subset=column)
        .groupBy(column)
        .agg(effect.alias(f"{column}_effect"))
    )


def _with_effects(
    features_df: DataFrame, effects: Mapping[str, DataFrame]
) -> DataFrame:
    for column, effect_df in effects.items():
        joined = broadcast_or_salted_join(
            features_df, effect_df, [column], "loan_id", how="left"
        )
        features_df = joined.fillna({f"{column}_effect": 0.0})
    return features_df


def _features() -> dict[str, Column]:
    log_rate = log(col("rate") / TYPICAL_RATE_PCT)
    return {
        "log_rate": log_rate,
        "log_rate_squared": log_rate * log_rate,
        "size": col("size"),
        "is_long": col("is_long"),
    }
