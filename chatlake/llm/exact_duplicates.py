"""Find equal texts by progressive refinement: length, then prefix hash, then full hash.

Each step marks the keys that several rows share in a bitmap of fixed size,
which every task holds; only rows whose key is marked go on to the next,
dearer step. A bit that two different keys share lets a row through in vain
but never loses one, so the result is exact at every size, and no text is
ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.llm.hot_keys import bitmap, bitmap_slot, join_per_key, mark
from chatlake.llm.texts import ascii_lower

PREFIX_CHARS = 64


def _shared_keys(rows: DataFrame, key: Column) -> DataFrame:
    """Bitmap of the keys that several rows have."""
    return bitmap(rows.groupBy(bitmap_slot(key).alias("slot")).count().where("count > 1"))


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hash_all: bool = False
) -> DataFrame:
    """Group equal texts and say which row of each group stays: the one with the largest id.

    Texts are equal when identical with A-Z in lower case; null counts as
    empty. Returns one row per input row: ``id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` (null for texts that were told apart before
    the last step, unless ``hash_all``). Rows that repeat the largest id all
    stay; a row without id stays only where its whole group has none. An
    empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    length = F.octet_length("text").cast("long")
    by_length = mark(rows, length, _shared_keys(rows, length), "same_length")
    prefix = F.xxhash64(F.octet_length("text"), ascii_lower(F.substring("text", 1, PREFIX_CHARS)))
    shared = _shared_keys(by_length.where("same_length"), prefix)
    by_prefix = mark(by_length, prefix, shared, "same_prefix").withColumn("candidate", F.expr("same_length and same_prefix"))

    full = F.sha2(ascii_lower(F.col("text")), 256)
    hashed = by_prefix.where("candidate").select("id", full.alias("text_sha256"))
    groups = hashed.groupBy("text_sha256").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    several = join_per_key(hashed, groups, "text_sha256", spread="id").select("id", "keep_id", "group_size", "text_sha256")
    single = by_prefix.where("not candidate").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        (full if hash_all else F.lit(None).cast("string")).alias("text_sha256"),
    )
    return several.unionByName(single).select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
