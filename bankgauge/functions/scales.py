"""Central definitions of the methodology's thresholds, labels, scores and colours."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from operator import eq, ge, gt, le, lt

from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Scale:
    """Maps a column to the grade of the first matching threshold.

    Nulls match no threshold and fall back to ``otherwise``.
    """

    passes: Callable[[Column, float | str], Column]
    grades: Mapping[float | str, str | int]
    otherwise: str | int | None

    def __call__(self, value: Column) -> Column:
        (threshold, grade), *remaining = self.grades.items()
        case_expr = when(self.passes(value, threshold), grade)
        for threshold, grade in remaining:
            case_expr = case_expr.when(self.passes(value, threshold), grade)
        return case_expr.otherwise(self.otherwise)


# Loan statuses from best to worst. DPD is days past due; NPA is non-performing asset.
CURRENT = "Current"
OVERDUE_STATUSES = ("30-day DPD", "60-day DPD")
NPA_STATUSES = ("90+ DPD", "Written Off")
LOAN_STATUSES = (CURRENT, *OVERDUE_STATUSES, *NPA_STATUSES)

# Overall ratings classified as stressed.
STRESSED_RATINGS = ("Weak", "Critical")

# Basel III total capital ratios in percent: the floor, and the floor plus conservation buffer.
CAPITAL_FLOOR_PCT = 8.0
CAPITAL_MINIMUM_PCT = 10.5

# Maximum quarterly change in the NPA ratio, in percentage points, that counts as stable.
NPA_STABLE_RANGE = 0.05

# Labels for annualised volatility, loan size, ratios in percent, score and forecast error.
RISK_FLAG = Scale(gt, {0.30: "High", 0.15: "Medium"}, "Low")
AMOUNT_BAND = Scale(
    le,
    {10_000: "<10K", 50_000: "10-50K", 200_000: "50-200K", 500_000: "200-500K"},
    "500K+",
)
NPA_HEALTH = Scale(lt, {2.5: "Healthy", 4: "Watch"}, "Stressed")
PORTFOLIO_HEALTH = Scale(lt, {1.5: "Healthy", 3: "Watch"}, "Stressed")
PROFITABILITY = Scale(gt, {25: "Excellent", 15: "Good", 8: "Fair"}, "Poor")
BASEL_STATUS = Scale(
    ge, {15: "Well Capitalised", 10: "Adequately Capitalised"}, "Under Pressure"
)
CAPITAL_ASSESSMENT = Scale(
    ge,
    {
        15: "Well above minimum — strong capital position",
        12: "Above minimum — adequate buffer maintained",
    },
    "Meets minimum — limited buffer, monitor closely",
)
OVERALL_RATING = Scale(ge, {80: "Strong", 60: "Stable", 40: "Weak"}, "Critical")
CONFIDENCE = Scale(lt, {5: "High", 10: "Medium"}, "Low")

# The four components of the health score, each worth up to 25 points.
PROFIT_POINTS = Scale(eq, {"Excellent": 25, "Good": 18, "Fair": 10}, 3)
NPA_POINTS = Scale(eq, {"Healthy": 25, "Watch": 15}, 5)
CAPITAL_POINTS = Scale(eq, {"Well Capitalised": 25, "Adequately Capitalised": 15}, 5)
ROE_POINTS = Scale(gt, {12: 25, 9: 18, 6: 10}, 3)

# Report colours. These thresholds are defined separately and differ from the label thresholds.
METRIC_COLOURS = {
    "npa": Scale(lt, {2: "green", 4: "amber"}, "red"),
    "capital": Scale(ge, {15: "green", 10: "amber"}, "red"),
    "roe": Scale(ge, {12: "green", 8: "amber"}, "red"),
    "buffer": Scale(ge, {4: "green", 0: "amber"}, "red"),
}
CONFIDENCE_COLOUR = Scale(eq, {"High": "green", "Medium": "amber"}, "red")
STATUS_COLOUR = Scale(
    eq,
    {
        "Strong": "green",
        "Stable": "blue",
        "Weak": "red",
        "Critical": "red",
        "Healthy": "green",
        "Watch": "amber",
        "Stressed": "red",
        "Well Capitalised": "green",
        "Adequately Capitalised": "amber",
        "Under Pressure": "red",
        "Improving": "green",
        "Worsening": "red",
    },
    "grey",
)


def metric_colour(value: Column, metric: str) -> Column:
    """Return green, amber or red for a metric in ``METRIC_COLOURS``, or grey for other metrics."""
    return METRIC_COLOURS[metric](value) if metric in METRIC_COLOURS else lit("grey")


def npa_flag(status: Column) -> Column:
    """Return 1 for a non-performing loan status, else 0 (including unknown and null statuses)."""
    return when(status.isin(*NPA_STATUSES), 1).otherwise(0)


def npa_trend(change: Column) -> Column:
    """Classify a quarterly change in the NPA ratio as improving, worsening or stable."""
    return (
        when(change < -NPA_STABLE_RANGE, "Improving")
        .when(change > NPA_STABLE_RANGE, "Worsening")
        .otherwise("Stable")
    )


def amount_band(amount: Column) -> Column:
    """Return the size band of a loan amount, or null if the amount is not positive."""
    return when(amount > 0, AMOUNT_BAND(amount))


def grade_rank(scale: Scale, grade: Column) -> Column:
    """Return a grade's 1-based rank on its scale, for sorting and comparing labels."""
    labels = [*scale.grades.values(), scale.otherwise]
    return Scale(eq, {label: rank for rank, label in enumerate(labels, 1)}, None)(grade)


def health_score_components(
    margin_pct: Column, npa_pct: Column, capital_pct: Column, roe_pct: Column
) -> dict[str, Column]:
    """Return the component scores by name. They sum to a health score of 16 to 100."""
    return {
        "profit_points": PROFIT_POINTS(PROFITABILITY(margin_pct)),
        "npa_points": NPA_POINTS(NPA_HEALTH(npa_pct)),
        "capital_points": CAPITAL_POINTS(BASEL_STATUS(capital_pct)),
        "roe_points": ROE_POINTS(roe_pct),
    }
