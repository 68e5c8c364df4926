"""Pack documents into token sequences, shortest pack first over the histogram of lengths.

Documents longer than a sequence are cut into full pieces and a rest. Lengths
are placed from long to short, all pieces of a length at once, each into the
pack with the most room; what results are a few packing patterns with counts.
Pieces find their place in a pattern by their rank among pieces of their
length, so no piece ever passes through the driver.
"""

from __future__ import annotations

import base64
import bisect
import os
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.llm.byte_bpe import SPLIT_PATTERN, load_vocabulary
from chatlake.sources.storage import cut_lineage

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
PIECES_PER_BUCKET = 100_000

# The vocabulary's one special token.
END_OF_TEXT = {"<|endoftext|>": 50256}


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """Byte-level BPE tokenizer from a file of ranks, kept for the next task of the same worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)


def _token_ids(path: str, text: str) -> np.ndarray:
    """Ids of a text of any kind; the string of the special token stands for its id."""
    try:
        return load_tokenizer(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # this library gives up on runs of about a million blanks
        [(special, number)], bpe = END_OF_TEXT.items(), load_vocabulary(path)
        parts = [np.frombuffer(bpe.encode(part), dtype="<u4") for part in text.split(special)]
        return np.concatenate([parts[0], *(np.append(number, part) for part in parts[1:])])


def _cut(path: str, most: int):
    """Task that turns documents into pieces of at most ``most`` ids."""

    def run(batches):
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                ids = np.append(_token_ids(path, text.as_py() or ""), END_OF_DOCUMENT).astype("<u4")
                for start in range(0, len(ids), most):
                    piece = ids[start : start + most]
                    rows.append((doc, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in columns], ["id", "start", "length", "ids_crc32", "doc_tokens"]
            )

    return run


def packing_patterns(histogram: dict[int, int], most: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths that fill a sequence, each with the number of sequences that follow it."""
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    rooms: list[int] = []  # rooms in use, ascending

    def add(pattern, count, room):
        if not by_room[room]:
            bisect.insort(rooms, room)
        by_room[room].append((pattern, count))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if rooms and rooms[-1] >= length:
                room = rooms[-1]
                pattern, count = by_room[room].pop()
                if not by_room[room]:
                    rooms.pop()
            else:
                room, pattern, count = most, (), left
            used = min(left, count)
            if used < count:
                add(pattern, count - used, room)
            add((*pattern, length), used, room - length)
            left -= used
    return [found for room in rooms for found in by_room[room]]


def _slots(patterns: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """For each length, the first rank, first sequence and offset of its places in the patterns."""
    taken, places, sequence = defaultdict(int), defaultdict(list), 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            places[length].append((taken[length], sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    return {length: np.array(rows, dtype=np.int64) for length, rows in places.items()}


def _place(slots: dict[int, np.ndarray]):
    """Task that turns a piece's rank among its length into a sequence and an offset."""

    def run(batches):
        for batch in batches:
            lengths, ranks = batch["length"].to_numpy(), batch["rank"].to_numpy()
            sequence, offset = np.zeros(len(ranks), dtype=np.int64), np.zeros(len(ranks), dtype=np.int64)
            for length in np.unique(lengths):
                rows, places = np.flatnonzero(lengths == length), slots[int(length)]
                at = np.searchsorted(places[:, 0], ranks[rows], side="right") - 1
                sequence[rows] = places[at, 1] + ranks[rows] - places[at, 0]
                offset[rows] = places[at, 2]
            kept = ["id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in kept), pa.array(sequence), pa.array(offset)], [*kept, "sequence_id", "offset"]
            )

    return run


def pack_documents(
    docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
    most: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Place every token of every document in a sequence of at most ``most`` tokens.

    ``tokenizer_path`` is a file of byte-pair ranks (default: byte_bpe_50k.tiktoken
    in the folder ``TOKENIZER_DIR``). Each document ends with id 0. Returns one
    row per piece: ``id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset``. A null or empty text is the single id 0.
    Rows that repeat an id, or have none, are packed like any other. An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    piece = "id long, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = cut_lineage(
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(_cut(path, most), piece)
    )
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots = _slots(packing_patterns(histogram, most))

    buckets = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), sum(histogram.values()) // PIECES_PER_BUCKET)
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("id", "start"), F.lit(buckets)))
    before = pieces.groupBy("length", "bucket").count().select(
        "length", "bucket",
        (F.sum("count").over(Window.partitionBy("length").orderBy("bucket")) - F.col("count")).alias("before"),
    )
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("id", "start"))
    ranked = pieces.withColumn("within", within).join(before, ["length", "bucket"]).select(
        "id", "start", "length", "ids_crc32", "doc_tokens", (F.col("before") + F.col("within") - 1).alias("rank")
    )
    return ranked.mapInArrow(_place(slots), f"{piece}, sequence_id long, offset long")
