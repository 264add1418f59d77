"""Expected credit loss: loan staging, probability of default and provisions."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from bankgauge.functions.numeric import clamp, stable_sum
from bankgauge.functions.periods import month_number
from bankgauge.functions.scales import CURRENT, LOAN_STATUSES, NPA_STATUSES
from bankgauge.operators import delinquency
from bankgauge.operators.credit import MILLION
from bankgauge.operators.joins import broadcast_or_salted_join, salted_join
from bankgauge.session import checkpointed

PERFORMING, OVERDUE, DEFAULTED = 1, 2, 3
STAGE_BY_STATUS = [
    (
        PERFORMING
        if status == CURRENT
        else DEFAULTED if status in NPA_STATUSES else OVERDUE
    )
    for status in LOAN_STATUSES
]

# (min, max) horizon. Performing loans use the minimum; overdue loans use their remaining term.
HORIZON_MONTHS = (12, 360)

LOSS_GIVEN_DEFAULT = 0.45


def loan_provisions(
    loans: DataFrame,
    notices: DataFrame,
    book_date: dt.date = delinquency.BOOK_DATE,
    loss_given_default: float = LOSS_GIVEN_DEFAULT,
) -> DataFrame:
    """Compute each loan's stage, default probability and provision 12 months after ``book_date``.

    Default probability is the probability of reaching stage 3 at any point within the horizon,
    using those months' roll rates pooled across banks by loan type. Provisions are not discounted.
    """
    # Build a null-safe join key so that loans without a type form their own product.
    product = coalesce(concat(lit("="), "loan_type"), lit(""))
    timelines = checkpointed(
        delinquency.build_status_timelines(loans, notices, book_date).select(
            "loan_id",
            "bank",
            "amount",
            "timeline",
            product.alias("product"),
            _remaining_term_months(book_date).alias("life"),
        )
    )
    status = element_at("timeline", -1)["status"]
    stage = lit(STAGE_BY_STATUS)[status]
    horizon = when(stage == OVERDUE, col("life")).otherwise(HORIZON_MONTHS[0])
    staged = timelines.withColumns(
        {"status": status, "stage": stage, "horizon": horizon}
    )

    # Evaluate the Markov chain once per distinct key combination rather than once per loan.
    keys = ["product", "status", "horizon"]
    segments = salted_join(
        staged.select(keys).distinct(),
        _build_transition_matrices(timelines),
        ["product"],
        "horizon",
    )
    default_probs = segments.select(
        *keys, _default_probability().alias("default_probability")
    )
    provision = col("amount") * col("default_probability") * loss_given_default
    return broadcast_or_salted_join(
        staged, default_probs, keys, spread_by="loan_id"
    ).select(
        "loan_id",
        "bank",
        "amount",
        "stage",
        "default_probability",
        provision.alias("provision"),
    )


def provisions_by_stage(provisions: DataFrame) -> DataFrame:
    """Aggregate ``loan_provisions`` into loan count, exposure and provision per bank and stage."""
    return provisions.groupBy("bank", "stage").agg(
        count("*").alias("loan_count"),
        (stable_sum(col("amount")) / MILLION).alias("exposure_mn"),
        (stable_sum(col("provision")) / MILLION).alias("provision_mn"),
    )


def _remaining_term_months(book_date: dt.date) -> Column:
    """Return the months from the last observed month to maturity, clamped to ``HORIZON_MONTHS``.

    Falls back to the minimum horizon if maturity is unknown.
    """
    maturity = month_number(col("issue_date")) + col("tenor_years").cast("long") * 12
    remaining = maturity - month_number(lit(book_date)) - delinquency.OBSERVED_MONTHS
    return coalesce(clamp(remaining, *HORIZON_MONTHS), lit(HORIZON_MONTHS[0])).cast(
        "int"
    )


def _build_transition_matrices(timelines: DataFrame) -> DataFrame:
    """Collect each product's monthly roll rates into an array of at most 25 entries."""
    transitions = delinquency.count_transitions(timelines, "product").dropna(
        subset="to_status"
    )
    entry = struct("from_status", "to_status", "roll_rate")
    by_product = delinquency.with_roll_rate(transitions, "product").groupBy("product")
    return by_product.agg(sort_array(collect_list(entry)).alias("rolls"))


def _default_probability() -> Column:
    """Compute default probability by backward induction from the horizon.

    Each status's probability is the roll-rate-weighted mean over its next statuses.
    """
    default_flags = lit([float(stage == DEFAULTED) for stage in STAGE_BY_STATUS])

    def step_backward(next_probs: Column, _: Column) -> Column:
        def status_probability(default_flag: Column, status: Column) -> Column:
            weighted_prob = aggregate(
                F.filter("rolls", lambda entry: entry["from_status"] == status),
                lit(0.0),
                lambda acc, entry: acc
                + entry["roll_rate"] * next_probs[entry["to_status"]],
            )
            return least(greatest(default_flag, weighted_prob), lit(1.0))

        return transform(default_flags, status_probability)

    months = sequence(lit(1), col("horizon"))
    return aggregate(months, default_flags, step_backward)[col("status")]
