"""Joins and filters that stay even when one key holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parts that the rows of one key are dealt to.
PARTS = 16
# Bits of a bitmap: 1 MB, so that it can be broadcast whatever the size of the input.
BITMAP_BITS = 1 << 23


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, spread: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``per_key``, which has one row for each key.

    Rows of a key are dealt to ``PARTS`` parts by the hash of the column
    ``spread``, and the row of ``per_key`` is repeated for each part. Both
    sides are shuffled, so that nothing is gathered on the driver.
    """
    parts = F.sequence(F.lit(0), F.lit(PARTS - 1))
    left = rows.withColumn("key_part", F.pmod(F.hash(spread), F.lit(PARTS)))
    return left.join(per_key.withColumn("key_part", F.explode(parts)).hint("merge"), [key, "key_part"], how).drop("key_part")


def bitmap_slot(key: Column) -> Column:
    return F.pmod(key, F.lit(BITMAP_BITS))


def bitmap(slots: DataFrame) -> DataFrame:
    """Bitmap, in pieces of 4 KB, of the distinct values in the column ``slot``."""
    return slots.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )


def mark(rows: DataFrame, key: Column, marked: DataFrame, name: str = "candidate") -> DataFrame:
    """Add the column ``name``: whether the slot of ``key`` is set in the bitmap ``marked``.

    Different keys can share a slot, so a true value may be wrong; a false one never is.
    """
    position = F.bitmap_bit_position(bitmap_slot(key))
    byte = F.conv(F.hex(F.substring("bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("getbit", byte, (position % 8).cast("int")) == 1
    joined = rows.withColumn("bucket", F.bitmap_bucket_number(bitmap_slot(key))).join(F.broadcast(marked), "bucket", "left")
    return joined.withColumn(name, F.coalesce(is_set, F.lit(False))).drop("bucket", "bits")
