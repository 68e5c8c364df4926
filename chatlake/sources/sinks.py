"""Keyed, idempotent writers on plain Parquet folders.

Without a table format that supports MERGE, a keyed table is kept as a set
of batch partitions (``batch_id=<n>``). Writing a batch replaces only that
partition (dynamic partition overwrite), so replaying a batch changes
nothing; reading takes, per key, the row of the latest batch (or of the
largest explicit order column). Readers see a consistent keyed table
while writers only ever touch their own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlake.operators.store import latest_by_key

BATCH_COLUMN = "batch_id"
# Compacted rows go below every batch, so that no batch written again can replace them.
COMPACTED_BATCH = -1


def _as_list(cols) -> list[str]:
    if cols is None:
        return []
    return [cols] if isinstance(cols, str) else list(cols)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as batch ``batch_id`` of the table at ``path``, in few files; other batches stay."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        .hint("rebalance")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def upsert_keyed(df: DataFrame, path: str, key, batch_id, order=None) -> None:
    """Write ``df`` as batch ``batch_id`` of the keyed table at ``path``.

    Rows of one key inside the batch are reduced to the one with the largest
    ``order`` first. Re-running the same batch overwrites its partition.
    """
    keys = _as_list(key)
    orders = _as_list(order)
    rows = latest_by_key(df, keys, orders) if orders else df.dropDuplicates(keys)
    (
        rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        .hint("rebalance")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def upsert_batches(df: DataFrame, path: str, key, batch_column: str, order) -> None:
    """Write every batch present in ``df`` (one partition per ``batch_column`` value).

    Each batch's partition is replaced as a whole, so replaying any batch is
    idempotent; batches not present in ``df`` are left untouched.
    """
    keys = _as_list(key)
    orders = _as_list(order)
    rows = latest_by_key(df, keys + [batch_column], orders)
    # Rebalance on the batch column: each batch lands in few files, and AQE
    # splits a batch too large for one task instead of writing it from one.
    (
        rows.withColumn(BATCH_COLUMN, F.col(batch_column).cast("bigint"))
        .hint("rebalance", BATCH_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def read_keyed(spark: SparkSession, path: str, key, schema: T.StructType, order=None) -> DataFrame:
    """The keyed table at ``path``: per key, the row of the latest batch.

    ``order`` (columns of ``schema``) overrides the batch order, for stores
    whose rows carry their own write sequence.
    """
    keys = _as_list(key)
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    rows = spark.read.schema(full).parquet(path)
    orders = _as_list(order) or [BATCH_COLUMN]
    latest = latest_by_key(rows, keys, orders if BATCH_COLUMN in orders else orders + [BATCH_COLUMN])
    return latest.select(*schema.names)


def replace_partition(df: DataFrame, path: str, partition_column: str) -> None:
    """Replace, whole, the partitions of ``path`` whose values appear in ``df``.

    Used for leaderboards: publishing a board removes every earlier row of
    that board (no stale ranks) and leaves the other boards as they are.
    """
    (
        df.hint("rebalance", partition_column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def compact_keyed(spark: SparkSession, path: str, out: str, key, schema: T.StructType, order=None) -> None:
    """Write the current view of the keyed table at ``path`` as one batch into ``out``.

    Batches written to ``out`` afterwards still win, also when the last one
    before the compaction is written again. Nothing under ``path`` is
    removed; the caller switches readers and writers to ``out`` and retires
    the old folder by its own policy.
    """
    current = read_keyed(spark, path, key, schema, order)
    upsert_keyed(current, out, key, batch_id=COMPACTED_BATCH)
