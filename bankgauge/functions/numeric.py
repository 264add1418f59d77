"""Null-safe arithmetic with results that are reproducible regardless of partitioning."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, rint, try_divide, when

# Values are snapped to a grid of 2e-9 before rounding, so anything within 1e-9 of a midpoint is
# treated as a tie. Otherwise summation order could change the last published digit.
GRID_STEPS_PER_UNIT = 5e8

# Doubles of this magnitude or greater have no fractional part to round.
MIN_INTEGRAL_DOUBLE = 2.0**52


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def clamp(value: Column, low: float, high: float = math.inf) -> Column:
    """Clamp the value to ``[low, high]``. Unlike ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def zero_if_tiny(value: Column, limit: float | Column) -> Column:
    """Return zero where ``abs(value) <= limit``, to remove floating-point noise."""
    return when(F.abs(value) <= limit, 0.0).otherwise(value)


def round_half_even(value: Column, places: int) -> Column:
    """Round half to even (banker's rounding), as used for all KPIs: 2.625 becomes 2.62."""
    return _unscale_rounded(rint(_scale_for_rounding(value, places)), places, value)


def round_half_away(value: Column, places: int) -> Column:
    """Round half away from zero, as used for control totals: 2.625 becomes 2.63."""
    return _unscale_rounded(F.round(_scale_for_rounding(value, places)), places, value)


def _scale_for_rounding(value: Column, places: int) -> Column:
    return rint(value * GRID_STEPS_PER_UNIT) / (GRID_STEPS_PER_UNIT / 10**places)


def _unscale_rounded(rounded: Column, places: int, value: Column) -> Column:
    # Adding zero normalises -0.0 to 0.0.
    return when(
        F.abs(value) < MIN_INTEGRAL_DOUBLE, rounded / 10.0**places + 0.0
    ).otherwise(value)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero."""
    return try_divide(numerator, denominator) * 100.0


def percent_change(value: Column, base: Column) -> Column:
    """Return the percentage change from ``base`` to ``value``, or null if ``base`` is zero."""
    return (try_divide(value, base) - 1.0) * 100.0


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(operator.add, columns)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def stable_sum(value: Column) -> Column:
    """Return an aggregate sum whose rounding error doesn't grow with the magnitude of the total.

    Integer parts sum exactly in a double (up to 2^53), so only the small sum of fractional parts
    incurs rounding error. Accuracy is close to a decimal sum, without its cost or overflow risk.
    """
    integer_part = rint(value)
    return F.sum(integer_part) + F.sum(value - integer_part)


def stable_mean(value: Column) -> Column:
    """Return the aggregate mean of the non-null values, using ``stable_sum``."""
    return try_divide(stable_sum(value), count(value))


def has_variation(value: Column) -> Column:
    """Check whether a group's values differ. A merged variance of equal values may be non-zero."""
    return F.min(value) < F.max(value)
