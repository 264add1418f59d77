"""Weekly counts of the loans reported as non-performing, from the stream of status updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bankgauge.functions.scales import NPA_STATUSES
from bankgauge.operators import delinquency
from bankgauge.operators.cleaning import clean_loans
from bankgauge.sources.inputs import read_input, stream_input
from bankgauge.sources.keyed_table import KeyedTable
from bankgauge.sources.warehouse import Warehouse
from bankgauge.streaming.runner import start_query

NAME = "live_npa_inflow"
UPDATES_TABLE = "live_npa_notices"
LENDERS_TABLE = "live_npa_lenders"
WEEK_KEY = ("bank", "week_start")


class NpaInflowStore:
    """Stores the weekly NPA totals and the status updates they are computed from.

    Distinct counts are not additive across batches, so each batch recomputes the affected weeks from
    the stored updates. A redelivered update has the same key and so is deduplicated.
    """

    def __init__(self, warehouse: Warehouse):
        self.lenders = KeyedTable(warehouse, LENDERS_TABLE, ["loan_id"])
        self.reports = KeyedTable(warehouse, UPDATES_TABLE, ["update_id", *WEEK_KEY])
        self.weeks = KeyedTable(warehouse, NAME, WEEK_KEY)

    def index_loans(self, raw_loans: DataFrame) -> None:
        """Build the lookup table of bank and amount by loan id, unless it already exists."""
        if not self.lenders.exists():
            self.lenders.replace(delinquency.lenders(clean_loans(raw_loans)))

    def reports_in(self, status_updates: DataFrame) -> DataFrame:
        """Apply ``get_npa_updates`` to a batch, looking up its loans without shuffling their table."""
        return delinquency.get_npa_updates(
            status_updates, self.lenders.lookup(status_updates)
        )

    def merge(self, npa_updates: DataFrame) -> None:
        """Merge a batch from ``get_npa_updates``. Idempotent, even after an interrupted run."""
        if not self.weeks.exists():
            self.reports.upsert(npa_updates)
            self.weeks.replace(delinquency.weekly_npa_inflow(self.reports.read()))
            return
        npa_updates.persist()
        try:
            self.reports.upsert(npa_updates)
            stored_updates = self.reports.on_dates_of(npa_updates, "week_start")
            # Aggregate before the join, so that a skewed bank and week is reduced to one row.
            weekly_totals = delinquency.weekly_npa_inflow(stored_updates)
            affected_keys = npa_updates.select(*WEEK_KEY).distinct()
            self.weeks.upsert(
                weekly_totals.join(affected_keys, list(WEEK_KEY), "left_semi")
            )
        finally:
            npa_updates.unpersist()


def start(
    status_updates: DataFrame,
    raw_loans: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Compute weekly NPA inflow from a stream of status updates joined to a static loan table."""
    store = NpaInflowStore(warehouse)
    store.index_loans(raw_loans)

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        store.merge(store.reports_in(batch_df))

    writer = delinquency.filter_status_updates(
        status_updates, NPA_STATUSES
    ).writeStream.foreachBatch(merge_batch)
    return start_query(writer, warehouse, NAME, every)


def stream_npa_inflow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Process the available status updates and return each bank's weekly non-performing inflow."""
    warehouse = Warehouse(spark, output_dir)
    status_updates = stream_input(
        spark, data_dir, "loan_status_updates", files_per_batch
    )
    start(
        status_updates, read_input(spark, data_dir, "raw_loans"), warehouse, every
    ).awaitTermination()
    return NpaInflowStore(warehouse).weeks.read()
