"""The output location: Parquet tables registered in the Spark catalog, CSV copies and views.

    tables/<name>/       tables that a job fully replaces
    merged/<name>/       tables that merges and streams upsert by key
    appended/<name>/     append-only streaming tables
    csv/<name>/          CSV copies and exports with headers, gzipped unless they are ranked lists
    validation/<name>/   control summaries of the last load
    reports/<day>/       the report tables for one report date
    price_history/       every quoted day with its indicators, usable or not
    landing/             CSV feeds converted to input tables
    streams/<name>/      checkpoints and state of streaming queries
    run_log/             completed stages of the full run
    releases/            commit records for sets of tables published atomically

Tables, report tables and the price history are never overwritten. Each write goes to a new folder,
``v1``, ``v2`` and so on, and readers use the latest complete version.
"""

import hashlib
import logging
import re
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from bankgauge.session import new_shared_path
from bankgauge.sources.csv_files import write_csv
from bankgauge.sources.database import Database
from bankgauge.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)

# Added to a folder once all its rows are written. It also records the schema, because an empty
# partitioned table has no data files to infer it from.
COMPLETION_MARKER = "_complete.json"

# The folders in which reruns overwrite results, and the marker showing that this library owns them.
REPLACED_FOLDERS = (
    "tables",
    "csv",
    "validation",
    "reports",
    "price_history",
    "landing",
)
OWNERSHIP_MARKER = "_bankgauge.json"

VERSION_PATTERN = re.compile(r"v(\d+)")

PARQUET_CODEC_SETTING = "spark.sql.parquet.compression.codec"


class ForeignLocation(FileExistsError):
    """Writing to the output location could overwrite files that this library does not own."""


class IncompleteTable(LookupError):
    """A table has no complete version."""

    def __init__(self, folder: str):
        super().__init__(f"No complete table at {folder}; run the job that builds it")


class Warehouse:
    """An output location and its catalog database.

    The files are the source of truth, so a new process can resume without a metastore. Only one job
    at a time may write a given table. The database name is derived from the location by default; a
    name must not be shared between locations.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ):
        self.spark = spark
        self.files = HadoopFileSystem(spark)
        self.root = self.files.absolute(str(root or new_shared_path(spark)))
        db_name = (
            database
            or f"bankgauge_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        self.database = Database(spark, db_name, self.path("tables"))
        self._claiming = threading.Lock()
        self._release: str | None = None
        self._postponed: list[Callable[[], None]] | None = None
        self._derived: dict[Callable, tuple[DataFrame, DataFrame]] = {}

    @property
    def parquet_codec(self) -> str:
        """The session's Parquet compression codec, defaulting to Zstandard."""
        return self.spark.conf.get(PARQUET_CODEC_SETTING, None) or "zstd"

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def replaceable(self, *parts: str) -> str:
        """Verify or claim ownership of the location and return a path that is safe to overwrite."""
        with self._claiming:
            if not self.files.exists(self.path(OWNERSHIP_MARKER)):
                for folder in map(self.path, REPLACED_FOLDERS):
                    if self.files.names_in(folder):
                        raise ForeignLocation(
                            f"{folder} is in use; choose another output location"
                        )
                self.files.add_record(
                    self.path(OWNERSHIP_MARKER), {"replaces": REPLACED_FOLDERS}
                )
        return self.path(*parts)

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        csv_copy: bool = False,
        csv_order: Sequence[Column | str] = (),
        parquet_options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Write ``df`` as a new version of a table and return the stored data.

        Readers see the previous version until the write succeeds.
        """
        stored_df = self.write(
            df,
            "tables",
            name,
            partition_by=partition_by,
            parquet_options=parquet_options,
        )
        if self._release is None:
            self.attach(name)
        if csv_copy:
            export_df = stored_df.orderBy(*csv_order) if csv_order else stored_df
            self.export(name, partial(write_csv, export_df, compressed=not csv_order))
        return stored_df

    def export(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Replace a CSV export by calling ``write_fn`` with its output folder."""
        action = partial(write_fn, self.replaceable("csv", name))
        if self._postponed is None:
            action()
        else:
            self._postponed.append(action)

    def has_export(self, name: str) -> bool:
        return self.files.exists(self.path("csv", name))

    @contextmanager
    def postponing_exports(self, actions: list[Callable[[], None]]) -> Iterator[None]:
        """Defer the block's CSV exports to ``actions``, for the caller to run or supersede."""
        self._postponed = actions
        try:
            yield
        finally:
            self._postponed = None

    @contextmanager
    def together(self) -> Iterator[None]:
        """Atomically publish all tables replaced in the block, or none of them if it fails.

        Inside the block this instance reads its own uncommitted writes. CSV copies are not deferred.
        """
        self._release = uuid.uuid4().hex
        try:
            yield
            self.files.add_record(self.path("releases", f"{self._release}.json"), {})
        finally:
            self._release = None
        self.attach()

    def has_table(self, name: str) -> bool:
        """Return whether the table has a complete version."""
        return any(map(self.is_complete, self._versions(self.path("tables", name))))

    def table(self, name: str) -> DataFrame:
        """Read a stored table. Raises ``IncompleteTable`` if it has no complete version."""
        return self.read(self.path("tables", name))

    def derived(
        self, source_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to a stored table, memoising the result until the table is replaced."""
        cached_source_df, result_df = self._derived.get(transform, (None, None))
        if not (
            cached_source_df is not None
            and cached_source_df.sameSemantics(source_df)
            and set(cached_source_df.inputFiles()) == set(source_df.inputFiles())
        ):
            result_df = transform(source_df)
            self._derived[transform] = source_df, result_df
        return result_df

    def release_of(self, name: str) -> str | None:
        """Return the table's current release id, shared by all tables in its ``together`` block."""
        return self.description(self.current_folder(self.path("tables", name)))[
            "release"
        ]

    def write(
        self,
        df: DataFrame,
        *parts: str,
        partition_by: Sequence[str] = (),
        parquet_options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Write a new version like ``replace``, but without a catalog entry, e.g. for a report."""
        base_path = self.replaceable(*parts)
        folder = f"{base_path}/v{max(self._version_numbers(base_path), default=0) + 1}"
        df.write.options(**(parquet_options or {})).parquet(
            folder,
            partitionBy=list(partition_by) or None,
            compression=self.parquet_codec,
        )
        self.mark_complete(folder, df.schema, partition_by=list(partition_by))
        return self._read(folder, df.schema)

    def read(self, base_path: str) -> DataFrame:
        """Read the latest complete version under a path, or an unversioned folder marked complete."""
        folder = self.current_folder(base_path)
        return self._read(folder, self.description(folder)["schema"])

    def current_folder(self, base_path: str) -> str:
        """Return the folder containing the Parquet files of the latest complete version."""
        for folder in (*self._versions(base_path), base_path):
            if self.is_complete(folder):
                return folder
        raise IncompleteTable(base_path)

    def superseded_folders(self) -> list[str]:
        """List the versions older than the current ones, which an operator may archive or delete."""
        reports = [
            report
            for day in self._inside(self.path("reports"))
            for report in self._inside(day)
        ]
        superseded = []
        for base_path in (
            *self._inside(self.path("tables")),
            *reports,
            self.path("price_history"),
        ):
            versions = self._versions(base_path)
            if current := next(filter(self.is_complete, versions), None):
                superseded += versions[versions.index(current) + 1 :]
        return superseded

    def mark_complete(self, folder: str, schema: StructType, **layout) -> None:
        """Write the completion marker that makes a new Parquet folder readable."""
        metadata = {
            "schema": schema.toNullable().jsonValue(),
            "release": self._release,
            **layout,
        }
        self.files.add_record(f"{folder}/{COMPLETION_MARKER}", metadata)
        log.info("Stored %s", folder)

    def is_complete(self, folder: str) -> bool:
        """Return whether a folder is fully written and its release, if any, is published or active."""
        if not self.files.exists(f"{folder}/{COMPLETION_MARKER}"):
            return False
        release_id = self.files.read_record(f"{folder}/{COMPLETION_MARKER}").get(
            "release"
        )
        return release_id in (None, self._release) or self.files.exists(
            self.path("releases", f"{release_id}.json")
        )

    def description(self, folder: str) -> dict:
        """Return the ``schema`` and layout metadata from a folder's completion marker."""
        metadata = self.files.read_record(f"{folder}/{COMPLETION_MARKER}")
        return {**metadata, "schema": StructType.fromJson(metadata["schema"])}

    def attach(self, *names: str) -> None:
        """Register the current version of the named tables (default: all) in the session catalog."""
        for name in names or filter(
            self.has_table, self.files.names_in(self.path("tables"))
        ):
            folder = self.current_folder(self.path("tables", name))
            metadata = self.description(folder)
            self.database.forget(name)
            table = self.database.register(
                name, folder, metadata["schema"], metadata["partition_by"]
            )
            if metadata["partition_by"]:
                self.spark.catalog.recoverPartitions(table)

    def publish_view(
        self, name: str, table: str, columns: Sequence[str], clause: str
    ) -> None:
        """Create a non-materialised view over a stored table if the view does not exist."""
        if not self.database.knows(table):
            self.attach(table)
        self.database.create_view(name, table, columns, clause)

    def _inside(self, folder: str) -> list[str]:
        return [f"{folder}/{name}" for name in self.files.names_in(folder)]

    def _version_numbers(self, base_path: str) -> list[int]:
        matches = filter(
            None, map(VERSION_PATTERN.fullmatch, self.files.names_in(base_path))
        )
        return [int(match[1]) for match in matches]

    def _versions(self, base_path: str) -> list[str]:
        """List the version folders, including incomplete ones, newest first."""
        return [
            f"{base_path}/v{number}"
            for number in sorted(self._version_numbers(base_path), reverse=True)
        ]

    def _read(self, folder: str, schema: StructType) -> DataFrame:
        # Restore the column order, because Spark moves partition columns to the end.
        return self.spark.read.schema(schema).parquet(folder).select(*schema.names)
