"""Loan portfolio yield and run-off per bank, assuming level monthly payments on every loan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    col,
    collect_list,
    count,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    make_date,
    sequence,
    sort_array,
    struct,
    try_divide,
)

from bankgauge.functions.numeric import stable_sum
from bankgauge.functions.periods import month_number
from bankgauge.operators.credit import MILLION, filter_loans_with_bank

TENOR_RANGE_YEARS = (1, 30)

# Divisor that converts an annual percentage rate to a monthly decimal rate.
PERCENT_MONTHS = 1200.0

# The worst case, from 1% to 25% on a 30-year portfolio, fully converges in six iterations.
NEWTON_STEPS = 10


def annuity_factor(monthly_rate: Column, months: Column) -> Column:
    """Return the present value of 1 paid at the end of each month for ``months`` months."""
    return -expm1(-months * log1p(monthly_rate)) / monthly_rate


def portfolio_yield(loans: DataFrame) -> DataFrame:
    """Compute each bank's yield as the internal rate of return (IRR) of its level-payment loans.

    Loans with the same term share an annuity factor, so any portfolio aggregates to at most 30
    sums, and Newton's method solves for the rate within a single row per bank.
    """
    rate = col("interest_rate")
    term_totals = (
        _with_payment_terms(loans)
        .groupBy("bank", "months")
        .agg(
            count("*").alias("loans"),
            stable_sum(col("amount")).alias("lent"),
            stable_sum(col("payment")).alias("payment"),
            F.min(rate).alias("lowest_rate"),
            F.max(rate).alias("highest_rate"),
        )
    )
    portfolios = term_totals.groupBy("bank").agg(
        F.sum("loans").alias("loan_count"),
        F.sum("lent").alias("lent"),
        F.sum("payment").alias("monthly_payments"),
        F.min("lowest_rate").alias("lowest_rate"),
        F.max("highest_rate").alias("highest_rate"),
        sort_array(collect_list(struct("months", "payment"))).alias("terms"),
    )
    monthly_yield = aggregate(
        sequence(lit(1), lit(NEWTON_STEPS)),
        col("lowest_rate") / PERCENT_MONTHS,
        lambda estimate, _: _newton_step(estimate),
    )
    clamped_yield = least(
        greatest(monthly_yield * PERCENT_MONTHS, "lowest_rate"), "highest_rate"
    )
    return portfolios.select(
        "bank", "loan_count", "monthly_payments", clamped_yield.alias("yield_pct")
    )


def project_runoff(loans: DataFrame, book_year: int) -> DataFrame:
    """Project interest, principal and closing balance per bank for each year after ``book_year``.

    A balance is the present value of the remaining payments, so each loan explodes to one row per
    year rather than one per payment, and those rows are partially aggregated before the shuffle.
    """
    issue_month = month_number(col("issue_date"))
    year = col("year")
    maturity_year = F.year(add_months("issue_date", "months"))
    active_loans = _with_payment_terms(loans).filter(
        (F.year("issue_date") <= book_year) & (maturity_year > book_year)
    )

    def remaining_payments(year_end: Column) -> Column:
        december = month_number(make_date(year_end, lit(12), lit(1)))
        return greatest(issue_month + col("months") - december, lit(0))

    def outstanding_balance(payment_count_column: str) -> Column:
        rate = col("interest_rate") / PERCENT_MONTHS
        return (
            col("payment") / MILLION * annuity_factor(rate, col(payment_count_column))
        )

    loan_years = active_loans.withColumn(
        "year", explode(sequence(lit(book_year + 1), maturity_year))
    )
    schedule = loan_years.withColumns(
        {"at_start": remaining_payments(year - 1), "at_end": remaining_payments(year)}
    )
    annual_payment = col("payment") / MILLION * (col("at_start") - col("at_end"))
    principal = outstanding_balance("at_start") - outstanding_balance("at_end")
    return schedule.groupBy("bank", "year").agg(
        count("*").alias("paying_loans"),
        stable_sum(annual_payment - principal).alias("interest_mn"),
        stable_sum(principal).alias("principal_mn"),
        stable_sum(outstanding_balance("at_end")).alias("closing_balance_mn"),
    )


def _with_payment_terms(loans: DataFrame) -> DataFrame:
    """Keep loans with a bank and a valid tenor, and add ``months`` and the monthly ``payment``."""
    valid_loans = filter_loans_with_bank(loans).filter(
        col("tenor_years").between(*TENOR_RANGE_YEARS)
    )
    months = col("tenor_years") * 12
    payment = col("amount") / annuity_factor(
        col("interest_rate") / PERCENT_MONTHS, months
    )
    return valid_loans.withColumns({"months": months, "payment": payment})


def _newton_step(rate: Column) -> Column:
    """Return the next rate estimate from one Newton iteration on log(present value).

    The function is convex, so an estimate that starts below the root never overshoots.
    """

    def add_term(acc: Column, term: Column) -> Column:
        months = term["months"]
        factor = annuity_factor(rate, months)
        neg_derivative = (factor - months * F.pow(1.0 + rate, -months - 1)) / rate
        return array(
            acc[0] + term["payment"] * factor, acc[1] + term["payment"] * neg_derivative
        )

    def update_rate(acc: Column) -> Column:
        present_value, neg_derivative = acc[0], acc[1]
        return rate + log(present_value / col("lent")) * try_divide(
            present_value, neg_derivative
        )

    return aggregate("terms", lit([0.0, 0.0]), add_term, update_rate)
