"""Subtree totals of trees of any shape, by parallel tree contraction.

Every round first rakes the leaves, adding what they hold to their parents, and
then compresses chains: of the nodes with a single child left, those whose turn
it is hand their child to their own parent and leave. Bushy trees lose their
leaves and long chains half their nodes in each round, so that the number of
rounds grows with the logarithm of the tree's size. A node that left owes its
total to the child it had then; following these debts gives every total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.sources.storage import cut_lineage


def _leaves_in(turn: int, node: Column, depth: Column) -> Column:
    """Whether a node of a chain may leave in this round, if its child may not.

    In a chain that is as old as the tree, every other depth that is still there
    goes. Chains that came about later have gaps, so their nodes draw lots.
    """
    step = F.lit(1 << min(turn, 62)).cast("long")
    return F.when(depth % step == 0, F.floor(depth / step) % 2 == 1).otherwise(F.xxhash64(node, F.lit(turn)) % 2 == 0)


def subtree_totals(nodes: DataFrame, sums: list[str]) -> DataFrame:
    """Sum each of the columns ``sums`` over every node's subtree, itself included.

    ``nodes`` has ``node`` (unique, of any type), ``parent`` (null for a root),
    ``depth`` (one more than the parent's), ``children`` (their number) and the
    ``sums``, all longs. Returns ``node`` and the sums.
    """
    above = {name: f"{name}_above" for name in sums}  # what nodes that left between a node and its parent hold
    active = nodes.select("node", "parent", "depth", "children", *sums, *(F.lit(0).cast("long").alias(a) for a in above.values()))
    turn, raked, owed = 0, [], []
    while True:
        is_leaf = F.col("children") == 0
        raked.append(active.where(is_leaf).select("node", *sums))
        gathered = active.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count_if(~is_leaf).alias("children"),
            F.max(F.when(~is_leaf, F.struct("node", "depth", *above.values()))).alias("child"),
            *(F.coalesce(F.sum(F.when(is_leaf, F.col(n) + F.col(a))), F.lit(0)).alias(f"{n}_raked") for n, a in above.items()),
        )
        inner = active.where(~is_leaf).drop("children").join(gathered, "node")
        goes = (F.col("children") == 1) & F.col("parent").isNotNull() & _leaves_in(turn, F.col("node"), F.col("depth"))
        goes &= ~_leaves_in(turn, F.col("child.node"), F.col("child.depth"))
        inner = cut_lineage(
            inner.withColumns({n: F.col(n) + F.col(f"{n}_raked") for n in sums})
            .withColumn("goes", F.coalesce(goes, F.lit(False))).drop(*(f"{n}_raked" for n in sums))
        )
        if inner.isEmpty():
            break
        gone = inner.where("goes")
        owed.append(gone.select("node", F.col("child.node").alias("child"), *((F.col(n) + F.col(f"child.{a}")).alias(n) for n, a in above.items())))
        moved = gone.select(
            F.col("child.node").alias("node"), F.col("parent").alias("new_parent"),
            *((F.col(n) + F.col(a) + F.col(f"child.{a}")).alias(f"new_{a}") for n, a in above.items()),
        )
        active = inner.where("not goes").drop("child", "goes").join(moved, "node", "left").select(
            "node", F.coalesce("new_parent", "parent").alias("parent"), "depth", "children", *sums,
            *(F.coalesce(f"new_{a}", a).alias(a) for a in above.values()),
        )
        turn += 1

    totals = _union(raked)
    if not owed:
        return totals
    debts = _union(owed)
    for _ in range(len(owed).bit_length()):  # a debt is passed on at most once per round
        debts = cut_lineage(debts)
        onward = debts.select(F.col("node").alias("child"), F.col("child").alias("next"), *(F.col(n).alias(f"{n}_next") for n in sums))
        debts = debts.join(onward, "child", "left").select(
            "node", F.coalesce("next", "child").alias("child"), *((F.col(n) + F.coalesce(f"{n}_next", F.lit(0))).alias(n) for n in sums)
        )
    paid = totals.select(F.col("node").alias("child"), *(F.col(n).alias(f"{n}_paid") for n in sums))
    return totals.unionByName(debts.join(paid, "child").select("node", *((F.col(n) + F.col(f"{n}_paid")).alias(n) for n in sums)))


def _union(frames: list[DataFrame]) -> DataFrame:
    every = frames[0]
    for frame in frames[1:]:
        every = every.unionByName(frame)
    return every
