"""A Spark catalog database that exposes the stored files to SQL users."""

import threading
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Database:
    """Manages external tables and views. The database is created on first use."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self._spark = spark
        self._name = name
        self._location = location
        self._creating = threading.Lock()

    @cached_property
    def name(self) -> str:
        with self._creating:
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self._name}` LOCATION {_quote_sql_string(self._location)}"
            )
        return self._name

    def qualified(self, name: str) -> str:
        """Return the database-qualified SQL identifier of a table or view."""
        return f"`{self.name}`.`{name}`"

    def knows(self, name: str) -> bool:
        return self._spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        """Read a table or view through the catalog."""
        return self._spark.table(self.qualified(name))

    def register(
        self,
        name: str,
        location: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        bucket_by: tuple[int, str] | None = None,
    ) -> str:
        """Register an external Parquet table if it doesn't exist, and return its qualified name."""
        table = self.qualified(name)
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {table} ({schema.toDDL()}) USING parquet"
        ]
        if partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(partition_by)})")
        if bucket_by:
            num_buckets, bucket_col = bucket_by
            clauses.append(f"CLUSTERED BY ({bucket_col}) INTO {num_buckets} BUCKETS")
        self._spark.sql(" ".join([*clauses, f"LOCATION {_quote_sql_string(location)}"]))
        return table

    def forget(self, name: str) -> None:
        """Drop a table from the catalog. The table is external, so its files are not deleted."""
        self._spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def create_view(
        self, name: str, table: str, columns: Sequence[str], clause: str
    ) -> None:
        """Create a view of a table's columns, with a WHERE or ORDER BY clause, unless it exists."""
        query = f"SELECT {', '.join(columns)} FROM {self.qualified(table)} {clause}"
        self._spark.sql(f"CREATE VIEW IF NOT EXISTS {self.qualified(name)} AS {query}")

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query, resolving unqualified table and view names against this database."""
        catalog = self._spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.name)
        try:
            return self._spark.sql(query)
        finally:
            catalog.setCurrentDatabase(previous_database)

    def objects(self) -> dict[str, str]:
        """Map each object name in the database to its type: 'table' or 'view'."""
        return {
            table.name: "view" if table.tableType == "VIEW" else "table"
            for table in self._spark.catalog.listTables(self.name)
            if not table.isTemporary
        }


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
