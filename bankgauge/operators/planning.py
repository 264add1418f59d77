"""Business plan projections and plan-versus-actual comparisons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
)

from bankgauge.functions.numeric import percent, round_half_even
from bankgauge.functions.periods import quarter_number, quarter_of, year_of
from bankgauge.operators.cleaning import is_complete
from bankgauge.operators.joins import salted_join

PLAN_COLUMNS = ("plan_id", "bank", "plan_name")
ASSUMPTIONS = (
    "base_revenue_bn",
    "growth_rate",
    "cost_ratio",
    "retention_ratio",
    "npa_base",
)

FIRST_PLAN_YEAR = 2019
PLAN_QUARTERS = 24

# Lower bounds for projected revenue and NPA ratio.
REVENUE_FLOOR_BN = 0.1
NPA_FLOOR_PCT = 0.5


def project_growth_plans(
    assumptions: DataFrame,
    first_year: int = FIRST_PLAN_YEAR,
    quarters: int = PLAN_QUARTERS,
) -> DataFrame:
    """Return one row per valid plan and quarter, compounding revenue at the plan's annual rate.

    Cost and income are derived from revenue before the revenue floor is applied.
    """
    plan_quarters = _filter_valid_assumptions(assumptions).withColumn(
        "step", explode(sequence(lit(0), lit(quarters - 1)))
    )
    return _project_metrics(plan_quarters, first_year)


def plan_vs_actual(
    assumptions: DataFrame,
    financials: DataFrame,
    first_year: int = FIRST_PLAN_YEAR,
    quarters: int = PLAN_QUARTERS,
) -> DataFrame:
    """Compare planned and actual results per plan and year, using only quarters that have both."""
    plans = with_actuals(
        _filter_valid_assumptions(assumptions), financials, first_year, quarters
    )
    matched = _project_metrics(
        plans.select("*", inline("actuals")),
        first_year,
        "actual_revenue",
        "actual_income",
    )
    totals = {
        "planned_revenue_bn": "revenue_bn",
        "actual_revenue_bn": "actual_revenue",
        "planned_income_bn": "net_income_bn",
        "actual_income_bn": "actual_income",
    }
    annual_totals = matched.groupBy(*PLAN_COLUMNS, "year").agg(
        count("*").alias("matched_quarters"),
        *[
            round_half_even(F.sum(column), 3).alias(name)
            for name, column in totals.items()
        ],
    )
    attainment = percent(col("actual_revenue_bn"), col("planned_revenue_bn"))
    return annual_totals.withColumn("revenue_attainment_pct", attainment)


def with_actuals(
    plans: DataFrame,
    financials: DataFrame,
    first_year: int = FIRST_PLAN_YEAR,
    quarters: int = PLAN_QUARTERS,
) -> DataFrame:
    """Add the bank's results for the plan horizon as ``actuals``, dropping plans that have none.

    Each bank's results are collected into one small array, and a salted join distributes its plans
    across all tasks.
    """
    step = quarter_number() - _first_quarter(first_year)
    actual_struct = struct(
        step.alias("step"),
        col("revenue_bn").alias("actual_revenue"),
        col("net_income_bn").alias("actual_income"),
    )
    in_horizon = financials.filter(step.between(0, quarters - 1))
    actuals = in_horizon.groupBy("bank").agg(
        collect_list(actual_struct).alias("actuals")
    )
    return salted_join(plans, actuals, ["bank"], spread_by="plan_id")


def _filter_valid_assumptions(assumptions: DataFrame) -> DataFrame:
    return assumptions.filter(
        is_complete(assumptions.select(*ASSUMPTIONS)) & (col("growth_rate") > -1)
    )


def _first_quarter(year: int) -> Column:
    return quarter_number(lit(year), lit(1))


def _project_metrics(
    plan_quarters: DataFrame, first_year: int, *extra_cols: str
) -> DataFrame:
    """Project metrics from each row's plan assumptions and 0-based quarter offset, ``step``."""
    step, revenue = col("step"), col("revenue")
    projected = plan_quarters.withColumn(
        "revenue", col("base_revenue_bn") * F.pow(1.0 + col("growth_rate"), step / 4.0)
    )
    quarter_index = _first_quarter(first_year) + step
    cost = revenue * col("cost_ratio")
    metrics = {
        "revenue_bn": greatest(revenue, lit(REVENUE_FLOOR_BN)),
        "operating_cost_bn": cost,
        "net_income_bn": (revenue - cost) * col("retention_ratio"),
        "npa_ratio_pct": greatest(col("npa_base") * 100.0, lit(NPA_FLOOR_PCT)),
    }
    return projected.select(
        *PLAN_COLUMNS,
        year_of(quarter_index).alias("year"),
        quarter_of(quarter_index).alias("quarter"),
        *[round_half_even(value, 3).alias(name) for name, value in metrics.items()],
        *extra_cols,
    )
