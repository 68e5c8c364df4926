"""A lasting message store that several writers share: page loads, saved files and live feeds.

Every write of a message carries its ``version``, a list of numbers that puts
all writes of one id in order; readers take the largest. So it does not matter
in which order writers run, how they split their input, or whether one repeats
itself. Each batch of a writer is a partition of its own, named by the writer:
writing it again replaces it and touches nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlake import schemas
from chatlake.operators.store import latest_by_key

FIELDS = [
    "id", "content", "owner_user_id", "owner_user_name", "parent_message_id", "edited", "edits", "stars", "starred",
    "starred_by_you", "pinned", "pins",
]
ROW = T.StructType(
    [T.StructField("version", T.ArrayType(T.LongType())), T.StructField("source", T.StringType())]
    + [schemas.MESSAGE_FIELDS[name] for name in FIELDS]
)


def write_messages(writes: DataFrame, path: str, batch: str) -> None:
    """Write messages (``version``, ``source`` and the message fields) as ``batch`` of the store at ``path``."""
    rows = latest_by_key(writes.select(*ROW.names).where("id is not null"), "id", "version")
    typed = [F.col(field.name).cast(field.dataType).alias(field.name) for field in ROW.fields]
    (
        rows.select(*typed, F.lit(batch).alias("batch")).hint("rebalance").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{path}/messages")
    )


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The latest write of every message in the store at ``path``."""
    return latest_by_key(spark.read.schema(ROW).parquet(f"{path}/messages").select(*ROW.names), "id", "version")


def write_report(rows: DataFrame, path: str, report: str, batch: str) -> None:
    """Write ``rows`` as ``batch`` of a report that is kept beside the messages."""
    (
        rows.withColumn("batch", F.lit(batch)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{path}/{report}")
    )
