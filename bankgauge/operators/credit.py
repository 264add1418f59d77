"""Loan portfolio metrics. All are derived from sums that support map-side partial aggregation, so
large lenders do not skew the shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from bankgauge.functions import scales
from bankgauge.functions.numeric import percent, round_half_even, stable_sum
from bankgauge.functions.periods import period_label
from bankgauge.functions.windows import cumulative_frame
from bankgauge.session import checkpointed

MILLION = 1e6
SUBTOTAL_KEYS = ("bank", "loan_type")


def loan_sum_aggregates() -> list[Column]:
    """Return the additive aggregates that the other loan metrics are derived from."""
    amount = col("amount")
    rate = col("interest_rate")
    return [
        count("*").alias("loan_count"),
        F.sum("is_npa").alias("npa_count"),
        stable_sum(amount).alias("total_amount"),
        stable_sum(amount * col("is_npa")).alias("npa_amount"),
        stable_sum(rate).alias("rate_sum"),
        F.sum(amount * rate).alias("weighted_rate_sum"),
    ]


def aggregate_loans(loans: DataFrame, *keys: str) -> DataFrame:
    """Compute ``loan_sum_aggregates`` per group, from individual loans or ``loan_subtotals``.

    Spark prunes any aggregates that the caller doesn't use.
    """
    if "loan_count" in loans.columns:
        sum_cols = loans.drop(*SUBTOTAL_KEYS).columns
        return loans.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in sum_cols])
    return loans.groupBy(*keys).agg(*loan_sum_aggregates())


def loan_subtotals(loans: DataFrame) -> DataFrame:
    """Pre-aggregate loans in one pass and checkpoint them for rollups by bank, product or both."""
    return checkpointed(aggregate_loans(loans, *SUBTOTAL_KEYS))


def filter_loans_with_bank(loans: DataFrame) -> DataFrame:
    """Keep loans with a non-null ``bank``."""
    return loans.filter(col("bank").isNotNull())


def exposure_mn() -> Column:
    """Return total exposure in millions, from ``loan_sum_aggregates``."""
    return col("total_amount") / MILLION


def npa_rate_pct() -> Column:
    """Return the non-performing percentage by loan count, from ``loan_sum_aggregates``."""
    return col("npa_count") * 100.0 / col("loan_count")


def mean_interest_rate() -> Column:
    """Return the unweighted mean interest rate, from ``loan_sum_aggregates``."""
    return col("rate_sum") / col("loan_count")


def loan_kpis(loans: DataFrame) -> DataFrame:
    """Compute size, exposure, pricing, NPA rate and health per bank. Supports streaming input."""
    kpis = aggregate_loans(filter_loans_with_bank(loans), "bank").select(
        "bank",
        col("loan_count").alias("total_loans"),
        round_half_even(exposure_mn(), 2).alias("total_exposure_mn"),
        round_half_even(col("total_amount") / col("loan_count"), 0).alias(
            "avg_loan_size"
        ),
        round_half_even(mean_interest_rate(), 2).alias("avg_interest_rate"),
        "npa_count",
        round_half_even(npa_rate_pct(), 2).alias("npa_rate_pct"),
    )
    return kpis.withColumn(
        "portfolio_health", scales.PORTFOLIO_HEALTH(col("npa_rate_pct"))
    )


def loan_type_kpis(loans: DataFrame) -> DataFrame:
    """Compute loan count, exposure, NPA rate and mean interest rate per bank and product."""
    loans_with_type = filter_loans_with_bank(loans).filter(col("loan_type").isNotNull())
    return aggregate_loans(loans_with_type, "bank", "loan_type").select(
        "bank",
        "loan_type",
        "loan_count",
        round_half_even(exposure_mn(), 2).alias("exposure_mn"),
        round_half_even(npa_rate_pct(), 2).alias("npa_rate_pct"),
        round_half_even(mean_interest_rate(), 2).alias("avg_rate"),
    )


def loan_vintages(loans: DataFrame) -> DataFrame:
    """Compute volume, amount-weighted interest rate and NPA rate per issue month and amount band."""
    loans_with_date = loans.filter(col("issue_date").isNotNull())
    band_window = Window.partitionBy("amount_band").orderBy("issue_year", "issue_month")
    return aggregate_loans(
        loans_with_date, "issue_year", "issue_month", "amount_band"
    ).select(
        "issue_year",
        "issue_month",
        "amount_band",
        scales.grade_rank(scales.AMOUNT_BAND, col("amount_band")).alias(
            "band_position"
        ),
        "loan_count",
        exposure_mn().alias("exposure_mn"),
        (col("weighted_rate_sum") / col("total_amount")).alias("weighted_rate"),
        npa_rate_pct().alias("npa_rate_pct"),
        F.sum(exposure_mn())
        .over(cumulative_frame(band_window))
        .alias("cumulative_exposure_mn"),
    )


def npa_reconciliation(latest_statements: DataFrame, loans: DataFrame) -> DataFrame:
    """Reconcile each bank's latest reported NPA ratio with the ratio computed from its loans."""
    reported = latest_statements.select(
        "bank",
        period_label().alias("period"),
        col("npa_ratio_pct").alias("reported_npa_pct"),
    )
    observed = aggregate_loans(filter_loans_with_bank(loans), "bank").select(
        "bank",
        npa_rate_pct().alias("count_npa_pct"),
        percent(col("npa_amount"), col("total_amount")).alias("amount_npa_pct"),
    )
    found_in = (
        when(col("period").isNull(), "loans")
        .when(col("count_npa_pct").isNull(), "financials")
        .otherwise("both")
    )
    return reported.join(observed, "bank", "full").select(
        "bank",
        found_in.alias("found_in"),
        "period",
        "reported_npa_pct",
        "count_npa_pct",
        "amount_npa_pct",
        round_half_even(col("amount_npa_pct") - col("reported_npa_pct"), 3).alias(
            "gap_pct"
        ),
    )
