"""Helpers for starting streaming queries that resume from checkpoints in the output location."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bankgauge.session import SHUFFLE_PARTITIONS_SETTING, get_fixed_partition_count
from bankgauge.sources.warehouse import Warehouse

# Without a watermark state is never evicted, so store it on disk rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Starting a query temporarily changes session settings, so only one may start at a time.
_query_start_lock = threading.Lock()


def start_query(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that checkpoints to ``streams/<name>``.

    With a ``trigger_interval``, such as ``"1 minute"``, it runs until stopped. Otherwise it
    processes all available input and terminates.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    configured_writer = writer.option(
        "checkpointLocation", warehouse.path("streams", name)
    ).trigger(**trigger)
    with _query_start_lock, _use_state_defaults(warehouse.spark):
        return configured_writer.start()


@contextmanager
def _use_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies them when it starts."""
    defaults = {
        **STATE_SETTINGS,
        SHUFFLE_PARTITIONS_SETTING: str(get_fixed_partition_count(spark)),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
