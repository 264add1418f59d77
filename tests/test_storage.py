"""Tests for the shared directory, atomic table replacement and keyed upserts."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when

from bankgauge import session
from bankgauge.plans import loading
from bankgauge.sources.keyed_table import KeyedTable
from bankgauge.sources.warehouse import ForeignLocation, IncompleteTable, Warehouse
from tests.compare import values
from tests.samples import build_clean_financials, statement
from tests.stops import stopped_while_writing


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key int, size int")


def inject_write_failure(df):
    """Return a DataFrame whose tasks raise an error when it is written."""
    return df.withColumn("size", when(col("key") < 0, 0).otherwise(raise_error("lost")))


def test_checkpoints_are_written_to_shared_dir(spark):
    df = session.checkpointed(spark.range(3))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    assert checkpoint_dir.is_relative_to(urlparse(session.get_shared_dir(spark)).path)
    assert list(checkpoint_dir.glob("rdd-*/part-*")) and df.count() == 3


def test_default_warehouse_roots_are_unique_subdirs_of_shared_dir(spark):
    roots = {Path(urlparse(Warehouse(spark).root).path) for _ in range(2)}
    assert [root.parent for root in roots] == [
        Path(urlparse(session.get_shared_dir(spark)).path)
    ] * 2


def test_shared_dir_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(4).count())
        )
    assert counts == [4]


def test_failed_replace_preserves_previous_version(warehouse, pairs):
    previous_df = warehouse.replace("sizes", pairs((1, 10)))
    with pytest.raises(SparkRuntimeException):
        warehouse.replace("sizes", inject_write_failure(pairs((2, 20))))
    with stopped_while_writing("sizes"):
        warehouse.replace("sizes", pairs((2, 20)))
    assert values(warehouse.table("sizes"), "key") == [1]
    assert values(warehouse.database.read("sizes"), "key") == [1]
    assert warehouse.superseded_folders() == []

    warehouse.replace("sizes", pairs((3, 30)))
    assert values(warehouse.database.read("sizes"), "key") == [3] and values(
        previous_df, "key"
    ) == [1]
    assert [
        Path(version_dir).name for version_dir in warehouse.superseded_folders()
    ] == ["v3", "v2", "v1"]


def test_read_raises_after_failed_initial_write(warehouse, pairs):
    with stopped_while_writing("sizes"):
        warehouse.replace("sizes", pairs((1, 10)))
    with pytest.raises(IncompleteTable):
        warehouse.table("sizes")


def test_multi_table_replace_commits_atomically(spark, warehouse, pairs):
    reader = Warehouse(spark, warehouse.root)
    warehouse.replace("first", pairs((1, 10)))
    with pytest.raises(ZeroDivisionError), warehouse.together():
        warehouse.replace("first", pairs((2, 20)))
        raise ZeroDivisionError
    with warehouse.together():
        warehouse.replace("second", warehouse.table("first"))
        warehouse.replace("first", pairs((3, 30)))
        assert values(warehouse.table("first"), "key") == [3]
        assert values(reader.table("first"), "key") == [1] and not reader.has_table(
            "second"
        )
    assert [values(reader.table(name), "key") for name in ("first", "second")] == [
        [3],
        [1],
    ]


def test_unowned_files_are_never_overwritten(warehouse, tmp_path, pairs):
    unowned_file = tmp_path / "output" / "csv" / "sizes" / "by_hand.csv"
    unowned_file.parent.mkdir(parents=True)
    unowned_file.write_text("key,size")
    with pytest.raises(ForeignLocation):
        warehouse.replace("sizes", pairs((1, 10)), csv_copy=True)
    assert unowned_file.exists() and not warehouse.has_table("sizes")


def test_summary_view_reflects_latest_table_version(warehouse):
    for banks in (["Alder"], ["Cedar", "Birch"]):
        financials_df = build_clean_financials(statement(bank=bank) for bank in banks)
        warehouse.replace("quarterly_financials", financials_df)
        if len(banks) == 1:
            loading.publish_summary_view(warehouse)
            loading.publish_summary_view(warehouse)
        view_rows = warehouse.database.sql("SELECT bank FROM bank_summary").collect()
        assert [row.bank for row in view_rows] == sorted(banks)


def test_attach_registers_existing_tables_in_new_catalog(spark, warehouse, pairs):
    warehouse.replace("sizes", pairs((1, 10), (2, 20)), partition_by=["key"])
    other_warehouse = Warehouse(spark, warehouse.root, database="another_catalog")
    other_warehouse.attach()
    assert values(
        other_warehouse.database.sql("SELECT * FROM sizes"), "key", "size"
    ) == [
        (1, 10),
        (2, 20),
    ]


def test_upsert_inserts_updates_and_deletes(warehouse, pairs):
    table = KeyedTable(warehouse, "sizes", ["key"])
    delete_condition = col("size") == 0
    table.upsert(pairs((1, 10), (2, 20), (3, 30), (9, 0)), remove_if=delete_condition)
    previous_df = table.read()
    table.upsert(pairs((2, 21), (3, 0), (4, None)), remove_if=delete_condition)
    assert values(table.read(), "key", "size") == [(1, 10), (2, 21), (4, None)]
    assert values(
        table.lookup(pairs((2, 0), (2, 0), (3, 0)).select("key")), "size"
    ) == [21]
    assert values(previous_df, "key", "size") == [(1, 10), (2, 20), (3, 30)]


def test_uncommitted_upsert_leaves_table_unchanged(warehouse, pairs):
    table = KeyedTable(warehouse, "sizes", ["key"])
    table.replace(pairs((1, 10)))
    with pytest.raises(SparkRuntimeException):
        table.upsert(inject_write_failure(pairs((1, 11))))
    pairs((1, 12), (2, 20)).write.parquet(f"{table.path}/revision=7")
    assert values(table.read(), "key", "size") == [(1, 10)]
    table.upsert(pairs((3, 30)))
    assert values(table.read(), "key", "size") == [(1, 10), (3, 30)]


def test_change_sets_are_compacted_into_new_snapshot(warehouse, pairs):
    table = KeyedTable(warehouse, "sizes", ["key"], compact_after=2)
    for size in range(3):
        table.upsert(pairs((0, size), (size + 1, size)))
    snapshot_df = warehouse.read(f"{table.path}/revision=4")
    expected = [(0, 2), (1, 0), (2, 1), (3, 2)]
    assert (
        values(table.read(), "key", "size")
        == values(snapshot_df, "key", "size")
        == expected
    )


def test_cleanup_deletes_only_old_revisions_written_by_same_instance(warehouse, pairs):
    KeyedTable(warehouse, "sizes", ["key"]).replace(pairs((0, 0)))
    table = KeyedTable(warehouse, "sizes", ["key"], compact_after=1)
    for key in (1, 2):
        table.upsert(pairs((key, 0)))
    assert [
        revision_dir.rpartition("=")[2] for revision_dir in table.superseded_folders()
    ] == ["1", "3", "4"]
    assert values(table.read(), "key") == [0, 1, 2]


def test_bucketing_is_preserved_when_shuffle_partitions_change(
    spark, warehouse, pairs, settings
):
    KeyedTable(warehouse, "sizes", ["key"]).replace(
        pairs(*[(key, 1) for key in range(50)])
    )
    settings({"spark.sql.shuffle.partitions": "3"})
    reopened_table = KeyedTable(
        Warehouse(spark, warehouse.root, database="later_catalog"), "sizes", ["key"]
    )
    reopened_table.upsert(pairs(*[(key, 2) for key in range(50)]))
    assert values(reopened_table.read(), "size") == [2] * 50
