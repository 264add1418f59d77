"""Loan concentration metrics per bank, computed without sorting all of a bank's loans in one task."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    log2,
    row_number,
    struct,
    try_divide,
    when,
)

from bankgauge.functions.numeric import percent, stable_sum
from bankgauge.functions.windows import (
    preceding_frame,
    hash_sorted_window,
    cumulative_frame,
    unbounded_frame,
)
from bankgauge.operators.credit import aggregate_loans, filter_loans_with_bank
from bankgauge.operators.joins import broadcast_or_salted_join
from bankgauge.operators.ordering import with_running_totals
from bankgauge.operators.quantiles import grouped_quantiles

SIZE_QUANTILES = {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}

# Just under 0.5, so that exactly half of the exposure qualifies despite floating-point error.
HALF_SHARE_THRESHOLD = 0.5 * (1 - 1e-14)

# Squaring overflows above 2^512 and underflows below 2^-537, so squares are summed at three scales
# at once (Blue, 1978). Each bank uses the first scale whose upper bound exceeds its largest loan.
SCALE_BY_UPPER_BOUND = {2.0**-400: 2.0**-600, 2.0**400: 1.0, math.inf: 2.0**600}


def largest_exposures(loans: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each bank's ``top_n`` largest loans with their rank and share of its total exposure.

    Spark applies the rank limit in every map task, before the shuffle.
    """
    bank_loans = filter_loans_with_bank(loans)
    rank_window = hash_sorted_window("bank").orderBy(desc("amount"), "loan_id")
    ranked = bank_loans.withColumn("exposure_rank", row_number().over(rank_window))
    bank_totals = aggregate_loans(bank_loans, "bank").select("bank", "total_amount")
    return (
        ranked.filter(col("exposure_rank") <= top_n)
        .join(bank_totals, "bank")
        .select(
            "bank",
            "exposure_rank",
            "loan_id",
            "loan_type",
            "amount",
            "is_npa",
            percent(col("amount"), col("total_amount")).alias("book_share_pct"),
        )
    )


def loan_size_quantiles(loans: DataFrame) -> DataFrame:
    """Return the loan count and the p50, p90 and p99 loan amounts per bank."""
    extra_aggs = [count("*").alias("loan_count")]
    return grouped_quantiles(
        filter_loans_with_bank(loans), ["bank"], "amount", SIZE_QUANTILES, extra_aggs
    )


def exposure_concentration(loans: DataFrame) -> DataFrame:
    """Compute each bank's Herfindahl indices (HHI) by loan and region, and ``loans_for_half``."""
    bank_loans = filter_loans_with_bank(loans)
    scaled_amounts = [col("amount") / scale for scale in SCALE_BY_UPPER_BOUND.values()]
    region_totals = bank_loans.groupBy("bank", "loan_region").agg(
        count("*").alias("loans"),
        F.max("amount").alias("largest"),
        array(*map(F.sum, scaled_amounts)).alias("sums"),
        array(*[F.sum(amount * amount) for amount in scaled_amounts]).alias("squares"),
    )

    def hhi_at_scale(scale_index: int, upper_bound: float) -> Column:
        exposure = col("sums")[scale_index]
        total_squared = F.sum(exposure) * F.sum(exposure)
        hhi_struct = struct(
            try_divide(F.sum(col("squares")[scale_index]), total_squared).alias(
                "loan_hhi"
            ),
            try_divide(F.sum(exposure * exposure), total_squared).alias("region_hhi"),
        )
        return when(F.max("largest") < upper_bound, hhi_struct)

    hhi_df = region_totals.groupBy("bank").agg(
        F.sum("loans").alias("loan_count"),
        coalesce(
            *[hhi_at_scale(*entry) for entry in enumerate(SCALE_BY_UPPER_BOUND)]
        ).alias("indices"),
    )
    return hhi_df.join(loans_for_half(bank_loans), "bank").select(
        "bank", "loan_count", "indices.loan_hhi", "loans_for_half", "indices.region_hhi"
    )


def loans_for_half(loans: DataFrame) -> DataFrame:
    """Count exactly how many of each bank's largest loans are needed to reach half its exposure.

    A histogram finds the power-of-two bucket in which cumulative exposure reaches 50%. Only the
    distinct amounts in that bucket are then sorted, split across partitions.
    """
    bucketed = loans.withColumn("size_class", floor(log2("amount")))
    boundary_loans = broadcast_or_salted_join(
        bucketed,
        _find_half_exposure_buckets(bucketed),
        ["bank", "size_class"],
        spread_by="loan_id",
    )
    candidates = (
        boundary_loans.groupBy("bank", "amount", "larger_loans", "shortfall")
        .agg(count("*").alias("loans"))
        .withColumn("subtotal", col("amount") * col("loans"))
    )
    running_totals = with_running_totals(
        candidates, ["bank"], [desc("amount")], ["loans", "subtotal"]
    )
    remaining = col("shortfall") - (col("running_subtotal") - col("subtotal"))
    included_count = least(
        col("loans"), greatest(ceil(remaining / col("amount")), lit(0))
    )
    required_count = F.max("larger_loans") + F.sum(included_count)
    return running_totals.groupBy("bank").agg(required_count.alias("loans_for_half"))


def _find_half_exposure_buckets(bucketed: DataFrame) -> DataFrame:
    """Find the bucket in which each bank's cumulative exposure reaches 50%, largest bucket first.

    Also returns the number of loans in larger buckets and their shortfall from 50%. The range of a
    double limits each bank's window to a few thousand buckets.
    """
    histogram = bucketed.groupBy("bank", "size_class").agg(
        count("*").alias("loans"), stable_sum(col("amount")).alias("subtotal")
    )
    bucket_window = Window.partitionBy("bank").orderBy(desc("size_class"))

    def sum_larger_buckets(name: str) -> Column:
        return coalesce(F.sum(name).over(preceding_frame(bucket_window)), lit(0))

    half_exposure = (
        F.sum("subtotal").over(unbounded_frame(bucket_window)) * HALF_SHARE_THRESHOLD
    )
    flagged = histogram.select(
        "bank",
        "size_class",
        sum_larger_buckets("loans").alias("larger_loans"),
        (half_exposure - sum_larger_buckets("subtotal")).alias("shortfall"),
        (
            F.sum("subtotal").over(cumulative_frame(bucket_window)) >= half_exposure
        ).alias("reaches_half"),
    )
    return flagged.filter(col("reaches_half") & (col("shortfall") > 0)).drop(
        "reaches_half"
    )
