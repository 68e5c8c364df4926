"""Partition layout helpers: heavy row work, and joins where one key has many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Parts that the rows of one key are dealt to.
PARTS = 32
# Partitions of a scan of small files that one task reads.
SMALL_SCANS = 16


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over at least the cluster's default parallelism before heavy parsing.

    A table packed into few large row groups scans as few partitions, which
    would leave per-row parsing on a handful of cores. Inputs that already
    scan as many partitions, and streaming inputs, are left as they are (no
    extra shuffle).
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    # Rows that were just repartitioned are counted by their plan: ``df.rdd`` would run that shuffle only to count.
    planned = df._jdf.queryExecution().sparkPlan().outputPartitioning().numPartitions()
    if (planned or df.rdd.getNumPartitions()) < target:
        return df.repartition(target)
    return df


def gather(files: DataFrame) -> DataFrame:
    """Merge the partitions of a scan of small files, without a shuffle, so that starting tasks isn't most of the work.

    A scan counts 4 MB for each file beside its size. So if files have up to
    256 KB, a task still reads no more than one of a scan of large files.
    """
    partitions = files.rdd.getNumPartitions()
    return files.coalesce(max(partitions // SMALL_SCANS, min(partitions, files.sparkSession.sparkContext.defaultParallelism)))


def join_attributes(rows: DataFrame, attributes: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left join of ``rows`` with ``attributes``, which has one row for each ``key``.

    The rows of a key, and those without one, are dealt to ``PARTS`` parts by
    the column ``spread_by``, and the attributes are repeated for each part. So
    a busy key never fills one task. Meant for attributes much smaller than the
    rows.
    """
    dealt = rows.withColumn("key_part", F.pmod(F.hash(spread_by), F.lit(PARTS)))
    repeated = attributes.withColumn("key_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return dealt.join(repeated, [key, "key_part"], "left").drop("key_part")
