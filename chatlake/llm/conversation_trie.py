"""Prefix trie of conversations: what a cache of shared beginnings would save.

Turns are numbered and hashed with their place, and a running exclusive or of
the hashes names every beginning of a conversation. Equal beginnings form a
node, whose parent's name is its own without its last turn.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.llm.hot_keys import join_per_key
from chatlake.llm.ordered_groups import deal_to_ranges, number_rows, running
from chatlake.llm.tree_totals import subtree_totals
from chatlake.sources.storage import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
# Ids that share all but so many low bits are listed together, at most 65,536 in one task.
ID_BITS = 16


def _beginnings(turns: DataFrame) -> DataFrame:
    """One row per conversation and turn: the names of the beginning that ends there and of the one before it."""
    hashes = [F.xxhash64(F.lit(half), "role", "text").alias(name) for half, name in enumerate("ab")]
    slim = turns.select("conv", "turn", "role", *hashes, F.size(F.regexp_extract_all("text", F.lit(WORD), 0)).alias("words"))
    order = ["turn", "role", "a", "b"]
    rows = cut_lineage(number_rows(deal_to_ranges(slim, "conv", order), "conv", order))
    for name in "ab":
        placed = F.xxhash64("position", name)
        rows = running(rows.withColumn(f"own_{name}", placed), "conv", ["position"], placed, name, F.bit_xor, Column.bitwiseXOR)
    before = [F.col(name).bitwiseXOR(F.col(f"own_{name}")).alias(name) for name in "ab"]
    return rows.select(
        "conv", F.struct(F.col("position").alias("depth"), "a", "b").alias("name"),
        F.struct((F.col("position") - 1).alias("depth"), *before).alias("parent_name"), F.col("words").cast("long"),
    )


def _list_digests(batches):
    """SHA-256 of each name's parts, joined by commas. Rows come sorted, and a name's parts can fill many batches."""
    name, digest = None, None
    for batch in batches:
        done = []
        for part_name, part in zip(batch["name"].to_pylist(), batch["part"].to_pylist(), strict=True):
            if part_name == name:
                digest.update(b"," + part.encode())
                continue
            if digest:
                done.append((name, digest.hexdigest()))
            name, digest = part_name, hashlib.sha256(part.encode())
        yield _digest_rows(done, batch.schema.field("name").type)
    if digest:
        yield _digest_rows([(name, digest.hexdigest())], batch.schema.field("name").type)


def _digest_rows(rows: list[tuple[dict, str]], name_type: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([name for name, _ in rows], name_type), pa.array([digest for _, digest in rows], pa.string())], ["name", "ends_sha256"]
    )


def _ends(rows: DataFrame) -> DataFrame:
    """For each beginning that is a whole conversation, the digest of the ids of those conversations."""
    last = rows.groupBy("conv").agg(F.max("name").alias("name"))
    parts = last.groupBy("name", F.shiftright("conv", ID_BITS).alias("high")).agg(F.array_join(F.sort_array(F.collect_list("conv")), ",").alias("part"))
    in_order = parts.repartition("name").sortWithinPartitions("name", "high").select("name", "part")
    return in_order.mapInArrow(_list_digests, "name struct<depth: long, a: long, b: long>, ends_sha256 string")


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """Every distinct beginning of a conversation as a node, with totals over its subtree.

    ``conversations`` has the ids, in ``id_col``, of conversations that may be
    without turns. A node of depth d is a sequence of d turns, equal in role and
    text; the root has none. Returns per node ``conv_id`` (the smallest id of the
    conversations that begin so, its members), ``depth``, ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in the
    subtree), ``saved_tokens`` (over the subtree: members but one, times the words
    of the last turn) and ``ends_sha256`` (digest of the ids of members that end
    here, ascending and joined by commas).

    Null turns come first, and a null role or text counts as empty. Turns with
    the same number follow each other by role, then in an order that depends on
    their texts alone; repeated rows are turns of their own. Rows without an id
    are left out. An empty table gives an empty result.
    """
    text = [F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))]
    turns = turns.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), *text)
    ids = turns.select("conv")
    if conversations is not None:
        ids = ids.unionByName(conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("conv")))
    zero = F.lit(0).cast("long")
    root = F.struct(zero.alias("depth"), zero.alias("a"), zero.alias("b"))
    no_parent = F.lit(None).cast("struct<depth: long, a: long, b: long>")
    roots = ids.distinct().select("conv", root.alias("name"), no_parent.alias("parent_name"), zero.alias("words"))
    rows = cut_lineage(_beginnings(turns).unionByName(roots))

    nodes = cut_lineage(rows.groupBy("name").agg(
        F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.max("parent_name").alias("parent_name"), F.max("words").alias("words")
    ))
    parents = nodes.select(F.col("name").alias("parent_name"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where("parent_name is not null").groupBy(F.col("parent_name").alias("name")).agg(F.count("*").alias("n_children"))
    placed = join_per_key(nodes, parents, "parent_name", spread="conv_id", how="left")
    nodes = cut_lineage(placed.join(children, "name", "left").fillna(0, ["n_children"]))

    totals = subtree_totals(
        nodes.select(
            F.col("name").alias("node"), F.col("parent_name").alias("parent"), "name.depth", F.col("n_children").alias("children"),
            (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        ),
        ["n_leaves", "saved_tokens"],
    )
    found = nodes.join(totals.withColumnRenamed("node", "name"), "name").join(_ends(rows), "name", "left")
    return found.select(
        "conv_id", "name.depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
