"""Predict the probability that a bank's overall rating is downgraded in the next quarter.

A bank is at risk when its score is near its rating's lower bound or above its historical average.
The features capture both, with no look-ahead.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, count, lead, lit, when

from bankgauge.functions.periods import quarter_number
from bankgauge.functions.scales import OVERALL_RATING
from bankgauge.functions.windows import bank_quarterly_window, cumulative_frame
from bankgauge.models.logistic import LogisticModel, sigmoid
from bankgauge.operators.cleaning import STATEMENT_KEY
from bankgauge.operators.scorecard import rating_ordinal, with_score
from bankgauge.sources.warehouse import Warehouse

WEIGHTS_TABLE = "downgrade_weights"

FEATURES = (
    "is_strong",
    "is_stable",
    "cushion",
    "recent_cushion",
    "usual_cushion",
    "share_lower",
)
RECENT_QUARTERS = 4


def rating_outcomes(financials: DataFrame) -> DataFrame:
    """Return the rating, ``FEATURES`` and ``downgraded`` label for each bank and quarter.

    The label is null if the immediately following quarter has no statement.
    """
    score = col("overall_health_score")
    rating = col("overall_rating")
    window = bank_quarterly_window()
    cutoffs = OVERALL_RATING.grades.items()
    lower_bound = coalesce(*[when(rating == name, cutoff) for cutoff, name in cutoffs])
    shares_below_cutoff = [
        when(
            rating == name,
            avg((score < cutoff).cast("int")).over(cumulative_frame(window)),
        )
        for cutoff, name in cutoffs
    ]
    has_next_quarter = lead(quarter_number()).over(window) == quarter_number() + 1
    is_downgraded = lead(rating_ordinal(rating)).over(window) > rating_ordinal(rating)
    recent_window = window.rowsBetween(1 - RECENT_QUARTERS, 0)
    return with_score(financials).select(
        *STATEMENT_KEY,
        rating,
        when(has_next_quarter, is_downgraded.cast("int")).alias("downgraded"),
        (rating == "Strong").alias("is_strong"),
        (rating == "Stable").alias("is_stable"),
        (score - lower_bound).alias("cushion"),
        (avg(score).over(recent_window) - lower_bound).alias("recent_cushion"),
        (avg(score).over(cumulative_frame(window)) - lower_bound).alias(
            "usual_cushion"
        ),
        coalesce(*shares_below_cutoff).alias("share_lower"),
    )


@dataclass(frozen=True)
class DowngradeModel:
    """A logistic regression on ``FEATURES``."""

    terms: LogisticModel

    @classmethod
    def train(cls, outcomes: DataFrame, warehouse: Warehouse) -> "DowngradeModel":
        """Train on the labelled rows of ``rating_outcomes`` and save the model."""
        examples = outcomes.filter(col("downgraded").isNotNull() & _can_be_downgraded())
        model = LogisticModel.fit(examples, _features(), col("downgraded"), lit(1))
        warehouse.replace(WEIGHTS_TABLE, model.to_table(warehouse.spark))
        return cls(model)

    @classmethod
    def load(cls, warehouse: Warehouse) -> "DowngradeModel":
        """Load the model that ``train`` last saved to this warehouse."""
        return cls(LogisticModel.from_table(warehouse.table(WEIGHTS_TABLE)))

    def score(self, outcomes: DataFrame) -> DataFrame:
        """Replace the features with ``downgrade_probability``, which is 0 for the lowest rating."""
        prob = when(
            _can_be_downgraded(), sigmoid(self.terms.log_odds(_features()))
        ).otherwise(0.0)
        return outcomes.withColumn("downgrade_probability", prob).drop(*FEATURES)


def evaluate(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row with the MSE of the model and of a per-rating downgrade rate baseline."""
    base_rates = training.groupBy("overall_rating").agg(
        avg("downgraded").alias("share")
    )

    def mean_squared_error(predicted: Column) -> Column:
        return avg(F.pow(predicted - col("downgraded"), 2))

    return scored.join(broadcast(base_rates), "overall_rating", "left").agg(
        count("downgraded").alias("labelled_rows"),
        mean_squared_error(col("downgrade_probability")).alias("model_error"),
        mean_squared_error(coalesce("share", lit(0.0))).alias("baseline_error"),
    )


def _can_be_downgraded() -> Column:
    return col("overall_rating") != OVERALL_RATING.otherwise


def _features() -> dict[str, Column]:
    return {name: col(name) for name in FEATURES}
