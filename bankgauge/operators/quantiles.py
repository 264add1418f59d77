"""Approximate quantiles from mergeable sketches, which avoid sorting a group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, percentile_approx

# The relative rank error of an estimate is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 4_000


def grouped_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    beside: Sequence[Column] = (),
) -> DataFrame:
    """Compute the named approximate quantiles and any extra aggregates in ``beside`` per group.

    Each quantile is an observed value; there is no interpolation.
    """
    estimates = percentile_approx(column, list(quantiles.values()), RANK_ACCURACY)
    summary = df.groupBy(*keys).agg(*beside, estimates.alias("_estimates"))
    quantile_cols = {
        name: col("_estimates")[index] for index, name in enumerate(quantiles)
    }
    return summary.withColumns(quantile_cols).drop("_estimates")
