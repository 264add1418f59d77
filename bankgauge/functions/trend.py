"""Closed-form quadratic least-squares fits over t = 0, 1, ... n-1.

On equally spaced points the polynomials 1, u and u^2 - (n^2 - 1) / 12, with u = t - (n - 1) / 2,
are orthogonal. Each coefficient is therefore a ratio of sums, so any number of series can be fitted
with a plain aggregation or a cumulative window, without solving a linear system.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_divide

COEFFICIENTS = ("intercept", "slope", "curvature")


def moments(
    t: Column, y: Column, sum_fn: Callable[[Column], Column]
) -> dict[str, Column]:
    """Return the sums needed for a fit. ``sum_fn`` sums a column by group or over a window."""
    return {
        "points": sum_fn(lit(1)),
        "sum_y": sum_fn(y),
        "sum_ty": sum_fn(y * t),
        "sum_tty": sum_fn(y * t * t),
    }


def with_coefficients(moments_df: DataFrame) -> DataFrame:
    """Add ``COEFFICIENTS`` from ``moments``. Fits a line to two points and a constant to one."""
    n = col("points").cast("double")
    sum_y = col("sum_y")
    sum_ty = col("sum_ty")
    sum_tty = col("sum_tty")
    t_mean = (n - 1.0) / 2.0
    quad_at_zero = (n - 1.0) * (n - 2.0) / 6.0
    linear_norm = n * (n * n - 1.0) / 12.0
    quad_norm = linear_norm * (n * n - 4.0) / 15.0
    linear_coef = try_divide(sum_ty - t_mean * sum_y, linear_norm)
    quad_coef = try_divide(
        sum_tty - 2.0 * t_mean * sum_ty + quad_at_zero * sum_y, quad_norm
    )
    orthogonal_df = moments_df.withColumns(
        {
            "tilt": coalesce(linear_coef, lit(0.0)),
            "curvature": coalesce(quad_coef, lit(0.0)),
        }
    )
    linear_coef = col("tilt")
    quad_coef = col("curvature")
    return orthogonal_df.withColumns(
        {
            "intercept": sum_y / n - linear_coef * t_mean + quad_coef * quad_at_zero,
            "slope": linear_coef - 2.0 * t_mean * quad_coef,
        }
    ).drop("tilt", "sum_y", "sum_ty", "sum_tty")


def evaluate_trend(t: Column) -> Column:
    """Evaluate the quadratic defined by a row's ``COEFFICIENTS`` at ``t``."""
    return col("intercept") + t * (col("slope") + t * col("curvature"))
