"""Daily history per bank, partitioned so an incremental refresh reads only the years it needs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, when, year

from bankgauge.functions.windows import cumulative_frame
from bankgauge.session import checkpointed
from bankgauge.sources.keyed_table import KeyedTable
from bankgauge.sources.warehouse import Warehouse

YEAR_KEY = ["bank", "year"]


class DailyTable:
    """A table keyed by ``bank`` and ``trade_date``, partitioned by year. Rows are never deleted.

    Window frames are row-based and gaps can span years, so dates alone can't determine which
    partitions a frame covers. A small index table therefore stores row counts per bank and year.
    It is written before the data, so its counts may be too low after an interrupted run, which only
    makes a refresh read more than necessary.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.days = KeyedTable(
            warehouse, name, ["bank", "trade_date"], partition_by="year"
        )
        self.years = KeyedTable(warehouse, f"{name}_years", YEAR_KEY)

    def exists(self) -> bool:
        return self.days.exists() and self.years.exists()

    def read(self) -> DataFrame:
        return self.days.read().drop("year")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the full history with ``df`` and rebuild the year index."""
        self.days.replace(_with_year(df))
        self.years.replace(self.days.read().groupBy(*YEAR_KEY).count())

    def announce(self, days_df: DataFrame, seen: DataFrame) -> None:
        """Index the years of incoming days, and recount those in ``seen`` (read via ``near``)."""
        incoming_df = _with_year(days_df).select(*YEAR_KEY, lit(0).alias("count"))
        existing_df = _with_year(seen).select(*YEAR_KEY, lit(1).alias("count"))
        by_year = incoming_df.union(existing_df).groupBy(*YEAR_KEY)
        self.years.upsert(by_year.agg(F.sum("count").alias("count")))

    def upsert(self, df: DataFrame) -> None:
        """Upsert daily rows. New days must first be registered with ``announce``."""
        self.days.upsert(_with_year(df))

    def near(self, days_df: DataFrame, max_offset: int) -> DataFrame:
        """Read each bank's full years that may be within ``max_offset`` rows of ``days_df``."""
        targets_df = (
            _with_year(days_df)
            .select(*YEAR_KEY, lit(True).alias("is_named"))
            .distinct()
        )
        years_df = (
            self.years.lookup(days_df)
            .join(targets_df, YEAR_KEY, "full")
            .fillna({"count": 0})
        )
        for direction, order in (("after", asc("year")), ("before", desc("year"))):
            window = cumulative_frame(Window.partitionBy("bank").orderBy(order))
            years_df = years_df.withColumn("passed", F.sum("count").over(window))
            running_count_at_target = F.max(when(col("is_named"), col("passed"))).over(
                window
            )
            rows_between = col("passed") - col("count") - running_count_at_target
            years_df = years_df.withColumn(
                f"is_just_{direction}", rows_between < max_offset
            )
        return self.in_years(
            years_df.filter(col("is_just_after") | col("is_just_before"))
        )

    def in_years(self, years_df: DataFrame) -> DataFrame:
        """Read the rows for the given ``bank`` and ``year`` pairs."""
        return self.days.lookup(checkpointed(years_df.select(*YEAR_KEY))).drop("year")


def _with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", year("trade_date"))
