"""Cluster banks into peer groups using k-means on their latest standardised ratios."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from bankgauge.functions.numeric import sum_columns, has_variation
from bankgauge.models import ConvergenceError
from bankgauge.operators.scorecard import RATIO_COLUMNS
from bankgauge.session import checkpointed, run_concurrently

NUM_PEER_GROUPS = 5

# k-means can converge to a poor local optimum, so try several seeds and keep the best model.
SEEDS = (1, 2, 3)
INIT_STEPS = 5
MAX_ITERATIONS = 200

# A run converges when no centroid moves by more than this fraction of the typical cluster radius.
CONVERGENCE_TOLERANCE = 0.005


def assign_peer_groups(
    latest_statements: DataFrame, num_groups: int = NUM_PEER_GROUPS
) -> DataFrame:
    """Return each bank's latest ratios, standardised ``point`` and 1-based ``peer_group``."""
    ratios = checkpointed(latest_statements.select("bank", *RATIO_COLUMNS))
    points = ratios.withColumn("point", _standardise(ratios))
    num_banks = ratios.count()
    if not num_banks:
        return points.withColumn("peer_group", lit(1))
    vectors = points.withColumn("features", array_to_vector(col("point")))
    assignments = _fit_best_kmeans(
        vectors.select("features"), num_banks, num_groups
    ).transform(vectors)
    return assignments.select(
        *points.columns, (col("prediction") + 1).alias("peer_group")
    )


def group_centres(assignments: DataFrame) -> DataFrame:
    """Return each peer group's bank count, mean ratios and centroid (``centre``)."""
    dimensions = range(len(RATIO_COLUMNS))
    return assignments.groupBy("peer_group").agg(
        count("*").alias("bank_count"),
        *[avg(name).alias(name) for name in RATIO_COLUMNS],
        array(*[avg(col("point")[dim]) for dim in dimensions]).alias("centre"),
    )


def with_centre_distance(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each bank with its Euclidean distance to its centroid, in standard deviations."""
    deltas = [
        col("point")[dim] - col("centre")[dim] for dim in range(len(RATIO_COLUMNS))
    ]
    distance = sqrt(sum_columns(delta * delta for delta in deltas))
    return assignments.join(
        broadcast(centroids.select("peer_group", "centre")), "peer_group"
    ).select("bank", *RATIO_COLUMNS, "peer_group", distance.alias("centre_distance"))


def _standardise(ratios: DataFrame) -> Column:
    """Return the ratios as an array of z-scores; a constant ratio becomes 0."""

    def mean_and_stddev(name: str) -> Column:
        stddev = when(has_variation(col(name)), stddev_pop(name))
        return struct(avg(name), stddev)

    stats = ratios.agg(*map(mean_and_stddev, RATIO_COLUMNS)).first()
    return array(
        *[
            (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(RATIO_COLUMNS, stats)
        ]
    )


def _fit_best_kmeans(
    vectors: DataFrame, num_banks: int, num_groups: int
) -> KMeansModel:
    def fit(seed: int, radius: float = 1.0) -> KMeansModel:
        kmeans = KMeans(
            k=num_groups, seed=seed, initSteps=INIT_STEPS, maxIter=MAX_ITERATIONS
        )
        return kmeans.setTol(CONVERGENCE_TOLERANCE * radius).fit(vectors)

    models = run_concurrently(
        vectors.sparkSession, *[partial(fit, seed) for seed in SEEDS]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    # The cluster radius is usually about one standard deviation. An outlier can shrink it so much
    # that the run stops too early, in which case refit with a tighter tolerance.
    radius = math.sqrt(best_model.summary.trainingCost / num_banks)
    if radius < 0.5:
        best_model = fit(best_model.getSeed(), radius)
    if best_model.summary.numIter >= MAX_ITERATIONS:
        raise ConvergenceError(
            f"The peer groups have not settled in {MAX_ITERATIONS} iterations"
        )
    return best_model
