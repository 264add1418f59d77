"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, lit, pmod, struct, xxhash64

from bankgauge.session import new_shared_path
from bankgauge.sources.inputs import input_path

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]

# Maximum number of tasks that a single key's rows are distributed across.
NUM_SALTS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(input_path(data_dir, name))


def pack_row(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct so they can't collide with ``working_cols``."""
    aliased_cols = [column.alias(name) for name, column in working_cols.items()]
    return df.select(struct("*").alias("row"), *aliased_cols)


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpack the ``row`` struct and append ``extra_cols``, which replace fields of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(*[col("row")[name].alias(name) for name in names], *extra_cols)


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back. Unlike a checkpoint, this is columnar."""
    path = new_shared_path(df.sparkSession)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add per-key ``F.min``, ``F.max`` or ``F.sum`` aggregates to every row.

    A window function would process each key in a single task. This aggregates partially before the
    shuffle, then joins the results back on a key salted by ``salt_by``. ``df`` is read twice.
    """
    salted = df.withColumn(
        "_salt", pmod(xxhash64(salt_by), lit(NUM_SALTS)).cast("short")
    )
    aggregated = salted.groupBy(key).agg(
        collect_set("_salt").alias("_salts"),
        *[agg_fn(column).alias(name) for name, (agg_fn, column) in aggregates.items()],
    )
    replicated = aggregated.select(key, explode("_salts").alias("_salt"), *aggregates)
    return salted.join(replicated, [key, "_salt"]).drop("_salt")
