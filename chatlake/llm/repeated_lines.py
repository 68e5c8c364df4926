"""Remove lines that several documents share, except from the first that has them.

The distinct hashes of shared lines are indexed by a minimal perfect hash in
shards; each slot holds a fingerprint, the line's count and the document that
keeps it. Line hashes of the documents are sent to their shard and probe its
arrays there. Lines so common that they would crowd one shard are few by
arithmetic (at most ``COMMON_LINES``); they form a shard of their own that
every task holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.llm.perfect_hash import LineIndex
from chatlake.sources.storage import cut_lineage

MIN_LINE_CHARS = 10
# A line with over 1/COMMON_LINES of all shared occurrences is common; no more than that many can be.
COMMON_LINES = 10_000
KEYS_PER_SHARD = 1 << 20

_BLANKS = b" \t\n\x0b\x0c\r"
_INDEX = "sizes binary, bits binary, fingerprints binary, counts binary, owners binary"


def _key_hashes(lines: list[bytes], min_chars: int) -> np.ndarray:
    """128-bit hash of each line's key as two unsigned halves; zeros for a key that is too short."""
    digests = []
    for line in lines:
        key = line.strip(_BLANKS).lower()
        size = len(key)
        if size < 4 * min_chars and size >= min_chars:
            size = len(key.decode(errors="replace"))
        digests.append(xxhash.xxh3_128_digest(key) if size >= min_chars else bytes(16))
    return np.frombuffer(b"".join(digests), dtype=np.uint64).reshape(-1, 2)


def _line_hashes(min_chars: int):
    """Task that turns documents into one row per distinct line hash."""

    def run(batches):
        for batch in batches:
            found, ids = [np.zeros((0, 2), dtype=np.uint64)], []
            for doc, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                hashes = _key_hashes(text.as_py().split(b"\n"), min_chars)
                hashes = np.unique(hashes[hashes.any(axis=1)], axis=0) if len(hashes) > 1 else hashes[hashes.any(axis=1)]
                found.append(hashes)
                ids.append(np.full(len(hashes), doc, dtype=np.int64))
            halves = np.concatenate(found).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(ids) if ids else np.zeros(0, dtype=np.int64)),
                    pa.array(np.ascontiguousarray(halves[:, 0])),
                    pa.array(np.ascontiguousarray(halves[:, 1])),
                ],
                ["id", "high", "low"],
            )

    return run


def _column(table, name: str, kind=np.int64) -> np.ndarray:
    return table[name].to_numpy(zero_copy_only=False).astype(np.int64).view(kind)


def _build_shard(table: pa.Table) -> pa.Table:
    index = LineIndex.build(
        _column(table, "high", np.uint64), _column(table, "low", np.uint64), _column(table, "n"), _column(table, "owner")
    )
    return pa.Table.from_pylist([{"shard": table["shard"][0].as_py()} | index.to_row()])


def _probe(batches):
    """Task over rows sorted by shard, its index first: the line hashes that a document loses."""
    shard, index = None, None
    for batch in batches:
        shards = batch["shard"].to_numpy()
        cuts = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1]]) if len(shards) else []
        for start, end in zip(cuts, [*cuts[1:], len(shards)], strict=True):
            rows = batch.slice(start, end - start)
            if rows["id"][0].as_py() is None:
                shard, index = shards[start], LineIndex.from_row(rows.slice(0, 1).to_pylist()[0])
                rows = rows.slice(1)
            if shard != shards[start] or not len(rows):
                continue
            ids, high = _column(rows, "id"), _column(rows, "high")
            known, owners = index.owners_of(high.view(np.uint64), _column(rows, "low", np.uint64))
            lost = known & (owners != ids)
            yield pa.RecordBatch.from_arrays([pa.array(ids[lost]), pa.array(high[lost])], ["id", "high"])


def _rewrite(min_chars: int, common: dict[str, bytes]):
    """Task that joins what is left of each document's lines."""

    def run(batches):
        index = LineIndex.from_row(common)
        for batch in batches:
            texts, totals, losses = [], [], []
            for doc, text, lost in zip(batch["id"].to_pylist(), batch["text"], batch["lost"], strict=True):
                lines = text.as_py().split(b"\n")
                hashes = _key_hashes(lines, min_chars)
                known, owners = index.owners_of(hashes[:, 0], hashes[:, 1])
                drop = known & (owners != doc) if doc is not None else np.zeros(len(lines), dtype=bool)
                if lost.is_valid:
                    drop |= np.isin(hashes[:, 0].view(np.int64), lost.values.to_numpy())
                if drop.any():
                    texts.append(b"\n".join([line for line, out in zip(lines, drop.tolist(), strict=True) if not out]))
                else:
                    texts.append(text.as_py())
                totals.append(len(lines))
                losses.append(int(drop.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch["document"], pa.array(texts, pa.binary()), pa.array(totals, pa.int64()), pa.array(losses, pa.int64())],
                ["document", "kept", "n_lines", "n_dropped"],
            )

    return run


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_LINE_CHARS
) -> DataFrame:
    """Drop each line that at least two documents hold, except in the smallest id holding it.

    Lines are compared without blanks at their ends and with A-Z in lower
    case; lines shorter than ``min_chars`` code points always stay. Returns
    ``document`` (the input row as a struct), ``kept_text``, ``n_lines`` and
    ``n_dropped``. A null text is an empty one and has one empty line. Rows
    that repeat an id are one document. A row without id keeps all its lines
    and takes none from others. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit("").cast("binary")).alias("text")
    slim = docs.select(F.col(id_col).cast("long").alias("id"), text)
    hashes = slim.where("id is not null").mapInArrow(_line_hashes(min_chars), "id long, high long, low long")
    shared = cut_lineage(
        hashes.groupBy("high", "low").agg(F.count("*").alias("n"), F.min("id").alias("owner"), F.max("id").alias("last"))
        .where("owner < last").drop("last")
    )
    keys, uses = shared.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    is_common = F.col("n") * COMMON_LINES > F.lit(uses)
    common_lines = shared.where(is_common)
    common = common_lines.toPandas()
    common_index = LineIndex.build(
        common["high"].to_numpy(np.int64).view(np.uint64), common["low"].to_numpy(np.int64).view(np.uint64),
        common["n"].to_numpy(np.int64), common["owner"].to_numpy(np.int64),
    )

    shards = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), keys // KEYS_PER_SHARD)
    shard = F.pmod("high", F.lit(shards)).alias("shard")
    index = shared.where(~is_common).select(shard, "*").groupBy("shard").applyInArrow(_build_shard, f"shard long, {_INDEX}")
    # Every task knows the common lines, so they aren't sent to a shard, which they would crowd.
    rarer = hashes.join(F.broadcast(common_lines.select("high", "low")), ["high", "low"], "left_anti")
    probes = index.unionByName(rarer.select(shard, "*"), allowMissingColumns=True)
    lost = (
        probes.repartition("shard").sortWithinPartitions("shard", F.col("id").asc_nulls_first())
        .mapInArrow(_probe, "id long, high long").groupBy("id").agg(F.collect_list("high").alias("lost"))
    )
    whole = docs.select(F.struct("*").alias("document"), F.col(id_col).cast("long").alias("id"), text)
    kind = whole.schema["document"].dataType.simpleString()
    joined = whole.join(lost, "id", "left")
    return joined.mapInArrow(
        _rewrite(min_chars, common_index.to_row()), f"document {kind}, kept binary, n_lines long, n_dropped long"
    ).select("document", F.col("kept").cast("string").alias("kept_text"), "n_lines", "n_dropped")
