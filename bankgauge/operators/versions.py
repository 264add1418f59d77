"""Deduplication and upserts for versioned records: resent rows, corrections and restatements."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from bankgauge import session
from bankgauge.functions.windows import hash_sorted_window

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def latest_version(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the latest row according to the ``order`` columns.

    Spark runs this as a window group limit on both sides of the shuffle, so each map task emits
    one row per key regardless of the number of duplicates. Unlike ``max_by`` on a struct, it also
    allows column pruning.
    """
    version_window = hash_sorted_window(*keys).orderBy(*map(desc, order))
    ranked = rows.withColumn("_age", row_number().over(version_window))
    return ranked.filter(col("_age") == 1).drop("_age")


def repartition_by_key(
    versions: DataFrame, key: str, deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition by a non-null key, deriving the partition count from the row count.

    Skewed keys that exceed the per-task row limit first go through ``deduplicate``, which drops
    superseded versions across all tasks, so resent rows cannot overload a single task.
    """
    counts = versions.groupBy(key).count()
    skewed_keys = broadcast(
        counts.filter(col("count") > session.MOST_TASK_ROWS).select(key)
    )
    deduplicated = deduplicate(versions.join(skewed_keys, key, "left_semi"))
    # Rows with the same key are similar, so sorting them together improves shuffle compression.
    non_skewed = versions.join(skewed_keys, key, "left_anti").sortWithinPartitions(
        xxhash64(key)
    )
    num_partitions = session.get_sort_partition_count(
        versions.sparkSession, versions.count()
    )
    return (
        non_skewed.unionByName(deduplicated)
        .select(versions.columns)
        .repartition(num_partitions, key)
    )


def last_non_null(value: Column, order: Column) -> Column:
    """Return an aggregate expression for the last non-null value by ``order``."""
    return max_by(value, when(value.isNotNull(), order))


def init_merge_action(rows: DataFrame) -> DataFrame:
    """Initialise ``merge_action`` on a new table as the baseline for later merges."""
    return rows.withColumn("merge_action", lit(KEPT))


def merge_versions(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Upsert ``incoming`` into ``existing``, keeping the latest version of each key.

    Each input must have at most one row per key. The result has the columns of ``incoming`` plus
    two more. ``merge_action`` records how the key has changed since the initial load, so it is
    independent of how deliveries were batched or replayed. ``is_changed`` indicates whether this
    merge changed it.

    Inputs that are co-partitioned by one of the keys are merged without a shuffle.
    """
    previous = existing.select(
        *incoming.columns, col("merge_action").alias("_stored_action")
    )
    combined = incoming.unionByName(previous, allowMissingColumns=True)
    is_existing = col("_stored_action").isNotNull()
    version_window = Window.partitionBy(*keys).orderBy(
        *map(desc, order), is_existing.desc()
    )
    ranked = combined.withColumns(
        {
            "_age": row_number().over(version_window),
            "_displaced": lead("_stored_action").over(version_window),
        }
    )
    action = (
        when(is_existing, col("_stored_action"))
        .when(col("_displaced").isin(KEPT, UPDATED), UPDATED)
        .otherwise(INSERTED)
    )
    return ranked.filter(col("_age") == 1).select(
        *incoming.columns,
        action.alias("merge_action"),
        (~is_existing).alias("is_changed")
    )


def compute_changeset(
    existing: DataFrame, revised: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the new and changed rows of ``revised``, plus deleted keys with null values."""
    values = struct(*[name for name in revised.columns if name not in keys])
    joined = revised.select(*keys, values.alias("now")).join(
        existing.select(*keys, values.alias("before")), list(keys), "full"
    )
    return joined.filter(~col("now").eqNullSafe(col("before"))).select(*keys, "now.*")
