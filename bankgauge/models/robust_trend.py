"""Revenue trends fitted with Huber loss, which is robust to a few outlier quarters.

There is no closed-form solution, so each bank's short series is collected into one row and solved
in Arrow batches by iteratively reweighted least squares (IRLS). This takes a single pass over the
data rather than one per iteration.
"""

import warnings
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    greatest,
    lit,
    pandas_udf,
    sort_array,
    struct,
)

from bankgauge.functions.trend import COEFFICIENTS, evaluate_trend

MIN_HISTORY_QUARTERS = 8

# Residuals above this fraction of a bank's mean revenue incur linear rather than quadratic loss.
THRESHOLD_SHARE = 0.05

# A fit converges once its loss is provably within this relative tolerance of the optimum.
LOSS_TOLERANCE = 1e-6
MAX_ITERATIONS = 20_000


def robust_revenue_trend(
    financials: DataFrame,
    min_quarters: int = MIN_HISTORY_QUARTERS,
    threshold_share: float = THRESHOLD_SHARE,
) -> DataFrame:
    """Fit a quadratic trend per bank and return its coefficients, loss and next-quarter forecast.

    Only banks with enough history and positive mean revenue are included. A fit that doesn't
    converge keeps its last estimate and writes a warning to the executor log.
    """
    if min_quarters < len(COEFFICIENTS):
        raise ValueError("A quadratic needs at least three quarters")
    sorted_history = sort_array(collect_list(struct("year", "quarter", "revenue_bn")))
    series = financials.groupBy("bank").agg(
        count("*").alias("quarters"),
        (avg("revenue_bn") * threshold_share).alias("threshold_bn"),
        sorted_history["revenue_bn"].alias("revenues"),
    )
    eligible = series.where(
        (col("quarters") >= min_quarters) & (col("threshold_bn") > 0)
    )
    fitted = eligible.withColumn(
        "fit", _make_huber_fit_udf()(col("revenues"), col("threshold_bn"))
    )
    trends = fitted.select("bank", "quarters", "threshold_bn", "fit.*")
    return trends.withColumn(
        "next_revenue_bn", greatest(evaluate_trend(col("quarters")), lit(0.0))
    )


def _make_huber_fit_udf() -> Callable[[Column, Column], Column]:
    """Build the solver as a pandas UDF. It is nested so that executors don't need this package."""
    output_cols = [*COEFFICIENTS, "total_loss"]

    def solve_irls(series: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return coefficients and losses for equal-length series scaled by their thresholds."""
        length = series.shape[1]
        basis, r_factor = np.linalg.qr(
            np.vander(np.arange(length, dtype=float), 3, True)
        )
        outer_products = (basis[:, :, None] * basis[:, None, :]).reshape(length, -1)
        fits = np.empty((len(series), 3))
        losses = np.empty(len(series))
        # Indices of the series that have not converged yet, and their IRLS weights.
        unsettled = np.arange(len(series))
        weights = np.ones_like(series)
        for _ in range(MAX_ITERATIONS):
            values = series[unsettled]
            normal_matrix = (weights @ outer_products).reshape(-1, 3, 3)
            fit = np.linalg.solve(
                normal_matrix, ((weights * values) @ basis)[:, :, None]
            )[:, :, 0]
            residuals = values - fit @ basis.T
            abs_resid = np.abs(residuals)
            loss = np.where(
                abs_resid <= 1, abs_resid * abs_resid / 2, abs_resid - 0.5
            ).sum(axis=1)
            fits[unsettled], losses[unsettled] = fit, loss
            # The weighted residuals, scaled into [-1, 1], are feasible for the dual problem, so
            # they give a lower bound on the optimal loss.
            dual = weights * residuals
            dual /= np.maximum(np.abs(dual).max(axis=1, keepdims=True), 1)
            lower_bound = (dual * (residuals - dual / 2)).sum(axis=1)
            not_converged = loss - lower_bound > LOSS_TOLERANCE * loss
            unsettled = unsettled[not_converged]
            weights = 1 / np.maximum(abs_resid[not_converged], 1)
            if not unsettled.size:
                break
        else:
            warnings.warn(
                f"{unsettled.size} trends have not settled in {MAX_ITERATIONS} steps"
            )
        return np.linalg.solve(r_factor, fits.T).T, losses

    @pandas_udf(", ".join(f"{name} double" for name in output_cols))
    def fit_batch(revenues: pd.Series, thresholds: pd.Series) -> pd.DataFrame:
        results = np.empty((len(revenues), len(output_cols)))
        for indices in revenues.groupby(revenues.map(len)).indices.values():
            scale = thresholds.to_numpy()[indices, None]
            coefficients, losses = solve_irls(
                np.stack(revenues.iloc[indices].tolist()) / scale
            )
            results[indices] = np.hstack(
                [coefficients * scale, losses[:, None] * scale * scale]
            )
        return pd.DataFrame(results, columns=output_cols)

    return fit_batch
