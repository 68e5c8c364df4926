"""Group near-duplicate documents by an exact Jaccard join with vertical partitioning.

All word shingles have one global order, by hash, which is cut into
fragments. Work is done fragment by fragment and summed per document or pair:

1. Each fragment counts how many of a document's shingles no other document
   has. If the sum is too large, the document has no partner and is done.
2. Documents with equal sets become one. Of the rest, those that share one of
   their rarest shingles are candidates: by the prefix rule, linked documents do.
3. Each candidate pair's overlap is counted in every fragment and summed.

A group of thousands of near copies would have millions of pairs. So
candidates are first compared only with the most typical document that shares
the shingle; then only those pairs are left that could join two components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlake.llm.components import connected_components
from chatlake.llm.hot_keys import bitmap, bitmap_slot, join_per_key, mark
from chatlake.sources.storage import cut_lineage

WORDS = 5
PERCENT = 80
# Text whose shingles fill one fragment. Each document has a row in each fragment that it has shingles of, so few large ones are best.
BYTES_PER_FRAGMENT = 32 << 20
MIN_FRAGMENTS = 16
# Fragments of a candidate pair: few, as each is a row.
PAIR_FRAGMENTS = 8

_CHUNK = 1 << 20
_SHINGLES_AT_ONCE = 1 << 20
_BLANKS = [bytes([blank]) for blank in b" \t\n\x0b\x0c\r"]
_BLANK = np.isin(np.arange(256), [ord(blank) for blank in _BLANKS])
_VALUES = np.frombuffer(b"".join(xxhash.xxh3_64_digest(bytes([i])) for i in range(256)), dtype=np.uint64)


def _powers(base: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(_CHUNK, base, dtype=np.uint64)])


_BASE = 0x9E3779B97F4A7C15
_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, from differences of one running polynomial sum."""
    found, start = [], 0
    while start < len(text):
        end = start + _CHUNK
        if end < len(text):  # cut between words
            end = max(text.rfind(blank, start, end) for blank in _BLANKS) + 1
        if not end:  # a word that fills the chunk is hashed by itself
            end = min((at for at in (text.find(blank, start) for blank in _BLANKS) if at >= 0), default=len(text))
            found.append(np.array([xxhash.xxh3_64_intdigest(text[start:end])], dtype=np.uint64))
            start = end
            continue
        data = np.frombuffer(text, dtype=np.uint8, count=min(end, len(text)) - start, offset=start)
        edges = np.flatnonzero(np.diff(np.r_[True, _BLANK[data], True].astype(np.int8)))
        begins, ends = edges[::2], edges[1::2]
        sums = np.r_[np.uint64(0), np.cumsum(_VALUES[data] * _UP[: len(data)], dtype=np.uint64)]
        found.append(_mixed((sums[ends] - sums[begins]) * _DOWN[begins] + (ends - begins).astype(np.uint64)))
        start = end
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """Distinct hashes, ascending, of all runs of ``words`` words; of the whole text if it has fewer."""
    hashes = _word_hashes(text.lower())
    words = min(words, len(hashes))
    if not words:
        return hashes
    total = np.full(len(hashes) - words + 1, words, dtype=np.uint64)
    for k in range(words):
        total = _mixed(total * np.uint64(_BASE) + hashes[k : k + len(total)])
    return np.unique(total)


def _home(ids: np.ndarray, fragments: int) -> np.ndarray:
    """The fragment that counts a document even if it has no shingle there."""
    return (_mixed(ids.view(np.uint64)) % np.uint64(fragments)).astype(np.uint32)


def _slices(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Binary array of the stretches of ``values`` between ``cuts``."""
    offsets = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _deal(words: int, fragments: int):
    """Task that deals the shingles of its documents to fragments of the global order."""

    def rows(ids, sets):
        ids = np.array(ids, dtype=np.int64)
        shingles = np.concatenate(sets)
        fragment = (((shingles >> np.uint64(40)) * np.uint64(fragments)) >> np.uint64(24)).astype(np.uint32)
        doc = np.repeat(np.arange(len(ids)), [len(s) for s in sets])
        order = np.argsort(fragment, kind="stable")
        fragment, doc = fragment[order], doc[order]
        # A stretch is what one document has in one fragment; each document also has an empty one at home.
        starts = np.flatnonzero(np.r_[True, (fragment[1:] != fragment[:-1]) | (doc[1:] != doc[:-1])]) if len(doc) else np.zeros(0, dtype=np.int64)
        places = np.r_[fragment[starts], _home(ids, fragments)]
        holders = np.r_[ids[doc[starts]], ids]
        counts = np.r_[np.diff(np.r_[starts, len(doc)]), np.zeros(len(ids), dtype=np.int64)].astype(np.int32)
        by_place = np.argsort(places, kind="stable")
        found, firsts = np.unique(places[by_place], return_index=True)
        cuts = np.r_[firsts, len(places)]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(found.astype(np.int32)), _slices(holders[by_place], cuts), _slices(counts[by_place], cuts),
                _slices(shingles.astype(np.uint32)[order], np.r_[np.searchsorted(fragment, found), len(fragment)]),
            ],
            ["fragment", "ids", "counts", "shingles"],
        )

    def run(batches):
        for batch in batches:
            ids, sets, size = [], [], 0
            for doc, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                ids.append(doc)
                sets.append(shingle_hashes(text.as_py(), words))
                size += len(sets[-1])
                if size > _SHINGLES_AT_ONCE:
                    yield rows(ids, sets)
                    ids, sets, size = [], [], 0
            if ids:
                yield rows(ids, sets)

    return run


def _count_own(table: pa.Table) -> pa.Table:
    """How many shingles each document has in a fragment, and how many of them no other has.

    Shingles are told apart by 32 more bits of their hash; two that share them only make a document pass for longer.
    """
    ids, counts, shingles = (
        np.concatenate([np.frombuffer(value.as_buffer(), dtype=kind) for value in table[name]])
        for name, kind in (("ids", np.int64), ("counts", np.int32), ("shingles", np.uint32))
    )
    ordered = np.sort(shingles)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    own = np.zeros(len(shingles) + 1, dtype=np.int32)
    for start in range(0, len(shingles) if len(repeated) else 0, _SHINGLES_AT_ONCE):
        part = shingles[start : start + _SHINGLES_AT_ONCE]
        place = np.minimum(np.searchsorted(repeated, part), len(repeated) - 1)
        own[start + 1 : start + 1 + len(part)] = repeated[place] != part
    if not len(repeated):
        own[1:] = 1
    before = np.cumsum(own, out=own)[np.r_[0, np.cumsum(counts)]].astype(np.int64)
    return pa.table({"id": ids, "size": counts.astype(np.int64), "own": np.diff(before), "copies": (counts == 0).astype(np.int64)})


def _sets(words: int):
    """Task that yields each document's set of shingles, with a hash of the set."""

    def run(batches):
        for batch in batches:
            sets = [shingle_hashes(text.as_py(), words).view(np.int64) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([xxhash.xxh3_128_hexdigest(s.tobytes()) for s in sets], pa.string()), pa.array(sets, pa.list_(pa.int64()))],
                ["id", "set_hash", "shingles"],
            )

    return run


def _could_link(percent: int) -> Column:
    """Whether two sets can be linked if they share nothing before this shingle.

    Then what they share is at most what is left of either from here on. A
    linked pair passes at the first shingle it shares, if not at later ones.
    """
    left = lambda doc: F.col(f"{doc}.size") - F.col(f"{doc}.own") - F.col(f"{doc}.place") + 1
    return (F.least(left("a"), left("b")) * (100 + percent) >= percent * (F.col("a.size") + F.col("b.size"))) & (
        100 * F.least("a.size", "b.size") >= percent * F.greatest("a.size", "b.size")
    )


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose overlap, counted in each fragment and summed, reaches the threshold."""
    part = lambda k: F.filter("shingles", lambda x: F.pmod(x, F.lit(PAIR_FRAGMENTS)) == k)
    parts = sets.select(
        "id", F.size("shingles").alias("size"), F.posexplode(F.array(*(part(k) for k in range(PAIR_FRAGMENTS)))).alias("fragment", "part")
    )
    left = parts.select(F.col("id").alias("a"), "fragment", F.col("size").alias("size_a"), F.col("part").alias("part_a"))
    right = parts.select(F.col("id").alias("b"), "fragment", F.col("size").alias("size_b"), F.col("part").alias("part_b"))
    partial = pairs.join(left, "a").join(right, ["b", "fragment"]).select(
        "a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes"), F.size(F.array_intersect("part_a", "part_b")).alias("overlap")
    )
    summed = partial.groupBy("a", "b").agg(F.first("sizes").alias("sizes"), F.sum("overlap").alias("overlap"))
    return summed.where(F.col("overlap") * (100 + percent) >= percent * F.col("sizes")).select("a", "b")


def _components(sets: DataFrame, percent: int) -> DataFrame:
    """Components of distinct sets, for those that have a link."""
    shingles = sets.select("id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    shared = shingles.join(shingles.groupBy("shingle").count().where("count > 1"), "shingle")
    by_doc = Window.partitionBy("id")
    ranked = shared.withColumn("own", F.col("size") - F.count("*").over(by_doc)).withColumn(
        "place", F.row_number().over(by_doc.orderBy("count", "shingle"))
    )
    needed = F.ceil(F.col("size") * percent / 100)
    rare = cut_lineage(ranked.where(F.col("own") + F.col("place") <= F.col("size") - needed + 1).select("shingle", "id", "size", "own", "place"))

    typical = rare.groupBy("shingle").agg(F.min(F.struct("own", "id", "size", "place")).alias("doc")).select("shingle", "doc.*")
    near = lambda one, other, when: (
        one.alias("a").join(other.alias("b"), "shingle").where(_could_link(percent) & when)
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()
    )
    links = cut_lineage(_linked(near(typical, rare, F.col("a.id") != F.col("b.id")), sets, percent))

    found = connected_components(links)
    placed = rare.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    several = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_ends = cut_lineage(join_per_key(placed, several.select("shingle"), "shingle", spread="id"))
    apart = (F.col("a.id") < F.col("b.id")) & (F.col("a.component") != F.col("b.component"))
    more = cut_lineage(_linked(near(open_ends, open_ends, apart), sets, percent))
    stars = found.select(F.col("id").alias("a"), F.col("component").alias("b"))
    return connected_components(stars.unionByName(more))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more.

    Words are separated by ASCII blanks and compared with A-Z in lower case. A
    text with fewer words is one shingle; a null text or one without words has
    none and is linked with nothing. Returns one row per id: ``id``,
    ``n_shingles`` and ``component``, the smallest id that links reach. No
    link between different texts is lost. Rows that repeat an id must have
    equal texts and count once; rows without id take no part. An empty table
    gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit("").cast("binary")).alias("text")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text).where("id is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragments = max(MIN_FRAGMENTS, size // BYTES_PER_FRAGMENT)
    dealt = rows.mapInArrow(_deal(words, fragments), "fragment int, ids binary, counts binary, shingles binary")
    counted = dealt.groupBy("fragment").applyInArrow(_count_own, "id long, size long, own long, copies long")
    sizes = counted.groupBy("id").agg(*(F.sum(name).alias(name) for name in ("size", "own", "copies")))
    sizes = cut_lineage(sizes.select("id", (F.col("size") / F.col("copies")).cast("long").alias("n_shingles"), "size", "own"))

    linkable = sizes.where((F.col("size") > 0) & (100 * (F.col("size") - F.col("own")) >= percent * F.col("size"))).select("id")
    marked = mark(rows, F.col("id"), bitmap(linkable.select(bitmap_slot(F.col("id")).alias("slot")))).where("candidate")
    kept = marked.select("id", "text").join(linkable, "id").dropDuplicates(["id"])
    sets = cut_lineage(kept.mapInArrow(_sets(words), "id long, set_hash string, shingles array<long>"))
    first = sets.groupBy("set_hash").agg(F.min("id").alias("first"))
    components = _components(sets.join(first.select(F.col("first").alias("id")), "id"), percent)
    grouped = first.join(components, F.col("first") == F.col("id"), "left").select(
        "set_hash", F.coalesce("component", "first").alias("component")
    )
    members = join_per_key(sets.select("id", "set_hash"), grouped, "set_hash", spread="id").select("id", "component")
    return sizes.join(members, "id", "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component"))
