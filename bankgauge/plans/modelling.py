"""Jobs that train and save a model, score data with it and record evaluation metrics."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bankgauge.models import downgrade, loan_default, peer_groups
from bankgauge.plans.lineage import Lineage
from bankgauge.session import checkpointed
from bankgauge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FIRST_SCORED_DAY = dt.date(2024, 1, 1)


def loan_default_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_scored_day: dt.date = FIRST_SCORED_DAY,
) -> DataFrame:
    """Train a default model on loans issued before ``first_scored_day`` and score those since."""
    warehouse = Warehouse(spark, output_dir)
    loans = Lineage(spark, data_dir).loans
    is_holdout = col("issue_date") >= first_scored_day
    model = loan_default.DefaultModel.train(loans.filter(~is_holdout), warehouse)
    scores = model.score(loans.filter(is_holdout)).select(
        "loan_id", "bank", "is_npa", "npa_probability"
    )
    stored_scores = warehouse.replace("loan_default_scores", scores)
    _store_and_log_metrics(
        warehouse, "loan_default_metrics", loan_default.evaluate(stored_scores)
    )
    return stored_scores


def downgrade_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_scored_year: int = FIRST_SCORED_DAY.year,
) -> DataFrame:
    """Train a downgrade model on quarters before ``first_scored_year`` and score those since."""
    warehouse = Warehouse(spark, output_dir)
    outcomes = checkpointed(
        downgrade.rating_outcomes(Lineage(spark, data_dir).financials)
    )
    is_holdout = col("year") >= first_scored_year
    training = outcomes.filter(~is_holdout)
    scores = downgrade.DowngradeModel.train(training, warehouse).score(
        outcomes.filter(is_holdout)
    )
    _store_and_log_metrics(
        warehouse, "downgrade_metrics", downgrade.evaluate(scores, training)
    )
    return scores


def bank_peer_groups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    groups: int = peer_groups.NUM_PEER_GROUPS,
) -> DataFrame:
    """Cluster banks by their financial ratios and store each peer group's centroid and size."""
    assignments = peer_groups.assign_peer_groups(
        Lineage(spark, data_dir).newest_statements, groups
    )
    centroids = peer_groups.group_centres(assignments)
    stored_centroids = Warehouse(spark, output_dir).replace(
        "peer_group_centres", centroids
    )
    return peer_groups.with_centre_distance(assignments, stored_centroids)


def _store_and_log_metrics(warehouse: Warehouse, name: str, metrics: DataFrame) -> None:
    log.info("%s: %s", name, warehouse.replace(name, metrics).first().asDict())
