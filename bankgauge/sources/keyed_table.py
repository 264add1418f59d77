"""Merge-on-read upserts on plain Parquet: write only changed rows, read the latest row per key."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, collect_set, desc, lit, row_number
from pyspark.sql.types import IntegerType, StructField, StructType

from bankgauge.functions.numeric import all_of
from bankgauge.session import get_fixed_partition_count
from bankgauge.sources.warehouse import IncompleteTable, Warehouse

REVISION = "revision"


class KeyedTable:
    """A table with one row per key, stored as a snapshot followed by numbered change sets.

    A batch's keys are spread across the whole table, so copy-on-write would rewrite every file.
    Instead, each upsert appends a partition that becomes visible only once committed. Interrupted
    writes therefore lose no data, and retries are idempotent. After ``compact_after`` change sets,
    the current rows are compacted into a new snapshot.

    All partitions are bucketed by the first key column, so neither merges nor reads shuffle stored
    rows. That column must be evenly distributed, and keys must be non-null. ``partition_by`` names
    a low-cardinality integer column derived from the keys, such as the year of a date.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        compact_after: int = 32,
        partition_by: str | None = None,
    ):
        self.name = name
        self.path = warehouse.path("merged", name)
        self.keys = list(keys)
        self.compact_after = compact_after
        self._partition_by = [partition_by] if partition_by else []
        self._warehouse = warehouse
        self._descriptions: dict[int, dict] = {}
        self._written_here: list[int] = []

    @cached_property
    def buckets(self) -> int:
        """The number of buckets, fixed when the table is created."""
        if revisions := self._live_revisions():
            return self._descriptions[revisions[0]]["buckets"]
        return get_fixed_partition_count(self._warehouse.spark)

    def exists(self) -> bool:
        return bool(self._live_revisions())

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the table's bucketing, so stored rows need no shuffle."""
        return df.repartition(self.buckets, self.keys[0])

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. The table keeps the schema of its first write."""
        self._add(df.withColumn("is_removed", lit(False)), is_snapshot=True)

    def upsert(self, df: DataFrame, remove_if: Column | None = None) -> None:
        """Upsert ``df``, which must have one row per key, creating the table if needed.

        Rows matching ``remove_if`` are written as tombstones that delete their key.
        """
        revisions = self._live_revisions()
        is_removed = lit(False) if remove_if is None else remove_if.eqNullSafe(True)
        self._add(df.withColumn("is_removed", is_removed), is_snapshot=not revisions)
        if len(revisions) >= self.compact_after:
            self.replace(self.read())
            self._discard_own_before(revisions[0])

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        revisions = self._live_revisions()
        df = self._scan(revisions)
        if len(revisions) == 1 or len(self.keys) > 1:
            return self._current(df, revisions)
        # An anti join is cheaper than ranking every row, but shuffles unless the full key is bucketed.
        changes_df = df.filter(col(REVISION) > revisions[0])
        unchanged_df = df.filter(col(REVISION) == revisions[0]).join(
            changes_df, self.keys, "left_anti"
        )
        return self._current(changes_df, revisions[1:]).unionByName(
            self._current(unchanged_df, revisions[:1])
        )

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``lookup_df`` on the first key column.

        In a partitioned table, the partition column must also match; other partitions are pruned.
        """
        revisions = self._live_revisions()
        df = self._scan(revisions)
        bucket_key = self.keys[0]
        lookup_cols = [bucket_key, *self._partition_by]
        for name in self._partition_by:
            df = df.filter(col(name).isin(lookup_df.agg(collect_set(name)).first()[0]))
        keys_df = lookup_df.select(
            *[col(name).alias(f"_{name}") for name in lookup_cols]
        ).distinct()
        # Only the bucket key may be an equi-join key, or Spark would reshuffle the stored rows.
        partition_conditions = [
            col(name) - col(f"_{name}") == 0 for name in self._partition_by
        ]
        join_condition = all_of(
            [col(bucket_key) == col(f"_{bucket_key}"), *partition_conditions]
        )
        return self._current(
            df.join(keys_df.hint("shuffle_hash"), join_condition, "left_semi"),
            revisions,
        )

    def on_dates_of(self, lookup_df: DataFrame, date_key: str) -> DataFrame:
        """Return the current rows whose ``date_key`` value appears in ``lookup_df``.

        Dates have low cardinality, so they are collected and pushed down as a filter, which lets
        the scan skip change sets for other dates.
        """
        (dates,) = lookup_df.agg(collect_set(date_key)).first()
        return self.read().filter(col(date_key).isin(dates))

    def superseded_folders(self) -> list[str]:
        """List revision directories older than the latest snapshot, for archival or deletion."""
        snapshot = min(self._live_revisions(), default=0)
        return [
            self._folder(revision)
            for revision in self._revisions()
            if revision < snapshot
        ]

    def _current(self, df: DataFrame, revisions: Sequence[int]) -> DataFrame:
        if len(revisions) > 1:
            revision_window = Window.partitionBy(*self.keys).orderBy(desc(REVISION))
            df = df.withColumn("_age", row_number().over(revision_window)).filter(
                "_age = 1"
            )
        return df.filter(~col("is_removed")).drop("_age", "is_removed", REVISION)

    def _scan(self, revisions: Sequence[int]) -> DataFrame:
        if not revisions:
            raise IncompleteTable(self.path)
        spark = self._warehouse.spark
        fields = [
            *self._descriptions[revisions[0]]["schema"],
            StructField(REVISION, IntegerType()),
        ]
        table = self._warehouse.database.register(
            f"{self.name}_revisions",
            self.path,
            StructType(fields),
            partition_by=[REVISION, *self._partition_by],
            bucket_by=(self.buckets, self.keys[0]),
        )
        partition_specs = [
            f"PARTITION ({', '.join([f'{REVISION}={revision}', *subpartition])})"
            for revision in revisions
            for subpartition in self._descriptions[revision]["parts"]
        ]
        if partition_specs:
            spark.sql(
                f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )
        return spark.table(table).filter(col(REVISION).isin(*revisions))

    def _add(self, df: DataFrame, is_snapshot: bool) -> None:
        warehouse = self._warehouse
        revision = max(self._revisions(), default=0) + 1
        revision_dir = self._folder(revision)
        # Spark supports bucketed writes only through the catalog, so use a staging table.
        staging_table = f"{self.name}_draft"
        self.aligned(df).write.bucketBy(self.buckets, self.keys[0]).saveAsTable(
            warehouse.database.qualified(staging_table),
            format="parquet",
            mode="overwrite",
            partitionBy=self._partition_by or None,
            path=revision_dir,
        )
        warehouse.database.forget(staging_table)
        subpartitions = [
            [name] for name in warehouse.files.names_in(revision_dir) if "=" in name
        ]
        warehouse.mark_complete(
            revision_dir,
            df.schema,
            buckets=self.buckets,
            is_snapshot=is_snapshot,
            parts=subpartitions if self._partition_by else [[]],
        )
        self._written_here.append(revision)

    def _discard_own_before(self, previous_snapshot: int) -> None:
        """Delete old revisions so that a long-running stream doesn't accumulate snapshots.

        Only revisions written by this instance are deleted. The previous snapshot and its change
        sets are retained because readers may still be using them.
        """
        while self._written_here[0] < previous_snapshot:
            self._warehouse.files.remove_folder(self._folder(self._written_here.pop(0)))

    def _folder(self, revision: int) -> str:
        return f"{self.path}/{REVISION}={revision}"

    def _revisions(self) -> list[int]:
        split_names = (
            name.partition("=") for name in self._warehouse.files.names_in(self.path)
        )
        return sorted(
            int(value) for column, _, value in split_names if column == REVISION
        )

    def _live_revisions(self) -> list[int]:
        """Return the revisions of the latest committed snapshot and later committed change sets."""
        revisions = []
        for revision in reversed(self._revisions()):
            if revision not in self._descriptions:
                if not self._warehouse.is_complete(self._folder(revision)):
                    continue
                self._descriptions[revision] = self._warehouse.description(
                    self._folder(revision)
                )
            revisions.insert(0, revision)
            if self._descriptions[revision]["is_snapshot"]:
                return revisions
        return []
