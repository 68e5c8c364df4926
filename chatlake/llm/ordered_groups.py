"""Running totals in groups of any size: no group has to fit in one task.

Rows are sorted by group and order into ranges. A total over the rows before
one is then a total over earlier ranges plus one within the row's own range.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlake.sources.storage import cut_lineage


def deal_to_ranges(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Write ``rows`` in ranges of group and order; the column ``range`` numbers them in ascending order."""
    return cut_lineage(rows.repartitionByRange(group, *order).withColumn("range", F.spark_partition_id()))


def running(
    rows: DataFrame, group: str, order: list[str], value: Column, name: str,
    fold: Callable[[Column], Column], add: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add the column ``name``: ``value`` folded over each row of a group and all rows before it.

    ``rows`` come from ``deal_to_ranges``. ``fold`` is an aggregate function, and
    ``add`` puts two of its results together.
    """
    rows = rows.withColumn(name, value)
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    per_range = rows.groupBy(group, "range").agg(fold(F.col(name)).alias("total"))
    before = per_range.select(group, "range", fold(F.col("total")).over(earlier).alias("before"))
    within = Window.partitionBy(group, "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    total = fold(F.col(name)).over(within)
    summed = rows.join(before, [group, "range"]).withColumn(name, total)
    return summed.withColumn(name, F.coalesce(add(F.col(name), F.col("before")), F.col(name))).drop("before")


def number_rows(rows: DataFrame, group: str, order: list[str], name: str = "position") -> DataFrame:
    """Number the rows of each group from 1; ``rows`` come from ``deal_to_ranges``."""
    return running(rows, group, order, F.lit(1).cast("long"), name, F.sum, lambda one, other: one + other)
