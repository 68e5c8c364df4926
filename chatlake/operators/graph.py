"""Iterative graph jobs: reply threads, next-day chains and crawl reachability.

Chains here can be as long as a room's history, so one hop per Spark job
would take thousands of jobs. Where every node has at most one successor
(reply parents, next-day links) the walks use pointer doubling: round k
follows 2^k links at once, so the number of rounds grows with the log of
the chain length. Each round's state is written with ``checkpoint()`` into
the shared checkpoint folder, which cuts the lineage and lets a lost
executor resume from the last round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.sources.storage import cut_lineage


def reply_threads(messages: DataFrame) -> DataFrame:
    """Thread root and depth of every message, following reply parents upward.

    A message is a root when its parent is NULL or not a known message.
    Messages whose path runs into a cycle get NULL root and depth.
    Pointer doubling: after round k every message whose root is at most
    2^k links away is resolved; the walk stops at the first round that
    resolves nothing new (then every remaining path runs into a cycle).
    """
    nodes = messages.select("id", "parent_message_id")
    ids = nodes.select(F.col("id").alias("pid"))
    # Parent is followed only when it is itself a message (left join on the parent id).
    # Messages without a parent stay out of the join, where their keys would all meet in one task.
    replies = nodes.where("parent_message_id is not null").join(ids, F.col("parent_message_id") == F.col("pid"), "left")
    others = nodes.where("parent_message_id is null").select("id", F.col("parent_message_id").alias("anc"))
    linked = replies.select("id", F.col("pid").alias("anc")).unionByName(others)
    state = linked.select(
        "id",
        "anc",
        F.when(F.col("anc").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.when(F.col("anc").isNull(), F.col("id")).alias("root"),
    )
    state = cut_lineage(state)
    pending = state.where(F.col("root").isNull()).count()
    while pending > 0:
        s = state.alias("s")
        t = state.select(
            F.col("id").alias("t_id"), F.col("anc").alias("t_anc"), F.col("dist").alias("t_dist"), F.col("root").alias("t_root")
        )
        open_rows = s.where(F.col("root").isNull()).join(t, F.col("anc") == F.col("t_id"), "left")
        advanced = open_rows.select(
            "id",
            F.when(F.col("t_root").isNull(), F.col("t_anc")).alias("anc"),
            (F.col("dist") + F.col("t_dist")).alias("dist"),
            F.col("t_root").alias("root"),
        )
        state = cut_lineage(state.where(F.col("root").isNotNull()).unionByName(advanced))
        still = state.where(F.col("root").isNull()).count()
        if still == pending:
            break
        pending = still
    return state.select(
        "id",
        "root",
        F.when(F.col("root").isNotNull(), F.col("dist")).cast("int").alias("depth"),
    ).withColumnRenamed("root", "root_id")


def split_single_successor(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(edges of sources with exactly one successor, all other edges)."""
    degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    tagged = edges.join(degree, "src")
    single = tagged.where(F.col("out_degree") == 1).drop("out_degree")
    other = tagged.where(F.col("out_degree") > 1).drop("out_degree")
    return single, other


class JumpTables:
    """Lazily built tables J_k mapping a url to its 2^k-th successor and the hops to it.

    J_0 is the single-successor edge table; J_{k+1} = J_k composed with
    itself (one self-join). A level is built only when a walk needs it, and
    building stops for good once a table is empty (no chain is that long)
    or 2^k exceeds ``max_steps`` (the longest possible simple path; cycles
    keep their tables non-empty and are ended by this bound).
    """

    def __init__(self, single: DataFrame, max_steps):
        self.tables = [cut_lineage(single.select("src", "dst", "hops"))]
        self._max_steps = max_steps
        self.empty = self.tables[0].limit(1).count() == 0
        self.ended = self.empty

    @property
    def max_steps(self) -> int:
        """The step bound, computed on first use (only walks that need it pay for it)."""
        if callable(self._max_steps):
            self._max_steps = self._max_steps()
        return max(self._max_steps, 1)

    def get(self, k: int, bounded: bool = True):
        """J_k, or None when it is empty or (with ``bounded``) beyond the step bound.

        Walks with one start per group end by themselves (no new url), so
        they pass ``bounded=False`` and skip the emptiness count per level.
        """
        if self.empty:
            return None
        while len(self.tables) <= k:
            if self.ended or (bounded and (1 << len(self.tables)) > self.max_steps):
                return None
            a = self.tables[-1].alias("a")
            b = self.tables[-1].alias("b")
            nxt = cut_lineage(
                a.join(b, F.col("a.dst") == F.col("b.src")).select(
                    F.col("a.src").alias("src"), F.col("b.dst").alias("dst"), (F.col("a.hops") + F.col("b.hops")).alias("hops")
                )
            )
            if bounded and nxt.limit(1).count() == 0:
                self.ended = True
                return None
            self.tables.append(nxt)
        return self.tables[k]


def _advance(known: DataFrame, edges: DataFrame, group: list[str]) -> DataFrame:
    """Where each known url's edges lead to, with the position there."""
    return known.alias("k").join(edges.alias("e"), F.col("k.url") == F.col("e.src")).select(
        *[F.col(f"k.{g}").alias(g) for g in group], F.col("e.dst").alias("url"), (F.col("k.position") + F.col("e.hops")).alias("position")
    )


def chain_walk(tables: JumpTables, starts: DataFrame, group: list[str], one_start_per_group: bool = False) -> DataFrame:
    """Least ``position`` per (group, url) reachable from ``starts`` along the jump tables.

    ``starts`` holds group columns, url and a starting position, and is read
    several times. Level k moves every known url 2^k steps ahead, so after
    level k every url within 2^(k+1) - 1 steps of a start is known with its
    least position. With one start per group the walk also ends at the first
    level that finds no new url: the start's path has then ended or closed a
    cycle.
    """
    keys = group + ["url"]
    known = starts
    size = known.count() if one_start_per_group else None
    k = 0
    while True:
        table = tables.get(k, bounded=not one_start_per_group)
        if table is None:
            return known
        known = known.unionByName(_advance(known, table, group)).groupBy(*keys).agg(F.min("position").alias("position"))
        if one_start_per_group:
            known = cut_lineage(known)
            now = known.count()
            if now == size:
                return known
            size = now
        elif k % 4 == 3:
            known = cut_lineage(known)
        k += 1


def _node_count(edges: DataFrame) -> int:
    return edges.select(F.col("src").alias("u")).union(edges.select("dst")).distinct().count()


def chain_positions(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """(seed, url, position): least number of edges from each seed to each reachable url.

    ``edges`` holds (src, dst); ``seeds`` holds (seed). Destinations without
    edges of their own are reached but lead nowhere; cycles terminate.
    Exact for any graph: single-successor edges are walked by pointer
    doubling, the others by relaxation rounds (see ``shortest_hops``).
    """
    starts = seeds.select("seed", F.col("seed").alias("url")).distinct()
    return shortest_hops(edges.withColumn("hops", F.lit(1)), starts, group=["seed"], one_start_per_group=True)


def _improve(dist: DataFrame, found: DataFrame, keys: list[str]) -> DataFrame:
    """``dist`` with the positions of ``found`` where these are less; ``fresh`` marks such rows."""
    rows = dist.select(*keys, "position", F.col("position").alias("old")).unionByName(found, allowMissingColumns=True)
    best = rows.groupBy(*keys).agg(F.min("position").alias("position"), F.min("old").alias("old"))
    return cut_lineage(best.select(*keys, "position", (F.col("old").isNull() | (F.col("position") < F.col("old"))).alias("fresh")))


def shortest_hops(edges: DataFrame, starts: DataFrame, group: list[str], one_start_per_group: bool = False) -> DataFrame:
    """Least number of hops from the starts of each group to every reachable url.

    ``edges`` holds (src, dst, hops). Edges out of urls with one successor
    form chains, walked in log-depth by the jump tables. Edges out of urls
    with several successors are relaxed one hop per round, each round followed
    by a chain walk from the urls it improved, until no distance improves.
    The number of rounds is the number of branching hops a shortest path
    needs, not its length; ``hops_by_region`` takes most of them out first.
    """
    edges = cut_lineage(edges.groupBy("src", "dst").agg(F.min("hops").alias("hops")))
    single, other = split_single_successor(edges)
    other = cut_lineage(other)
    tables = JumpTables(single, lambda: _node_count(edges))
    keys = group + ["url"]
    starts = cut_lineage(starts.select(*keys).distinct().withColumn("position", F.lit(0)))
    dist = frontier = chain_walk(tables, starts, group, one_start_per_group=one_start_per_group)
    if other.limit(1).count() == 0:
        return dist
    while True:
        relaxed = _improve(dist, _advance(frontier, other, group), keys)
        improved = relaxed.where("fresh").drop("fresh")
        if improved.limit(1).count() == 0:
            return relaxed.drop("fresh")
        # Also urls that the relaxation itself improved can branch.
        walked = _improve(dist, chain_walk(tables, improved, group), keys)
        dist, frontier = walked.drop("fresh"), walked.where("fresh").drop("fresh")


def multi_source_hops(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """(url, hops): least number of edges from any seed url to each reachable url."""
    starts = seeds.select(F.col("seed").alias("url")).distinct()
    return shortest_hops(edges.withColumn("hops", F.lit(1)), starts, group=[]).select("url", F.col("position").alias("hops"))


def hops_by_region(edges: DataFrame, seeds: DataFrame, region: Callable[[Column], Column]) -> DataFrame:
    """The result of ``multi_source_hops``, found by contracting each region of urls.

    ``region`` names the region of a url: a small set of pages that link to
    each other, like the hour pages of one day. Regions are first walked by
    themselves, all at once, from every url where a path can enter them. A
    region then shrinks to edges from its entries straight to the entries of
    others. Where each region leads on to one other, these form plain chains,
    so the number of rounds grows with the logarithm of the number of regions,
    however much their pages branch. Right for any choice of regions; those
    with many entries and many pages cost their product.
    """
    edges = cut_lineage(edges.select("src", "dst").distinct())
    same = region(F.col("src")) == region(F.col("dst"))
    inside, across = edges.where(same & (F.col("src") != F.col("dst"))), edges.where(~same)
    entries = seeds.select(F.col("seed").alias("entry")).union(across.select("dst")).distinct()
    within = cut_lineage(
        shortest_hops(inside.withColumn("hops", F.lit(1)), entries.withColumn("url", F.col("entry")), group=["entry"])
    )
    onward = within.join(across, F.col("url") == F.col("src")).select(
        F.col("entry").alias("src"), "dst", (F.col("position") + 1).alias("hops")
    )
    entered = shortest_hops(onward, seeds.select(F.col("seed").alias("url")), group=[])
    entered = entered.select(F.col("url").alias("entry"), F.col("position").alias("before"))
    return within.join(entered, "entry").groupBy("url").agg(F.min(F.col("before") + F.col("position")).alias("hops"))


def thread_stats(messages: DataFrame, threads: DataFrame) -> DataFrame:
    """Per reply thread: message count, deepest reply, distinct participants, first and last id.

    ``threads`` is the output of ``reply_threads``; messages whose path runs
    into a cycle (NULL root) belong to no thread. Participants are distinct
    owner ids; counting them is a two-level aggregate ((root, owner) first),
    so a thread with one very busy poster never gathers its rows in one task.
    """
    joined = threads.where(F.col("root_id").isNotNull()).join(messages.select("id", "owner_user_id"), "id")
    per_owner = joined.groupBy("root_id", "owner_user_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("depth").alias("depth"), F.min("id").alias("first"), F.max("id").alias("last")
    )
    return per_owner.groupBy("root_id").agg(
        F.sum("n").cast("bigint").alias("messages"),
        F.max("depth").cast("int").alias("max_depth"),
        F.count("owner_user_id").cast("bigint").alias("participants"),
        F.min("first").alias("first_message_id"),
        F.max("last").alias("last_message_id"),
    )
