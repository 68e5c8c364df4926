"""Byte-level BPE encoding and decoding with a sentencepiece model made from a file of ranks.

A byte-level vocabulary is a list of byte strings, and merging prefers low
ranks. sentencepiece merges characters and prefers high scores. So each byte
becomes a character of its own, each token a piece scored by its negative rank,
and the ids of the two are the same. Texts are split into words first, as the
vocabulary expects, and each distinct word is encoded once and remembered.
"""

from __future__ import annotations

import base64
import os
import struct
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How text is split before bytes are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Byte b is written as the character FIRST_CHARACTER + b; these are all letters, so nothing is taken for a blank.
FIRST_CHARACTER = 0x100
_TO_CHARACTERS = {b: chr(FIRST_CHARACTER + b) for b in range(256)}
_TO_BYTES = {FIRST_CHARACTER + b: chr(b) for b in range(256)}

# Words remembered by a task, words encoded at a time, and bytes of ids or text that a task hands on at a time.
REMEMBERED_WORDS = 200_000
WORDS_AT_A_TIME = 100_000
BATCH_BYTES = 8 << 20


def _varint(number: int) -> bytes:
    out = bytearray()
    while number > 127:
        out.append(number & 127 | 128)
        number >>= 7
    return bytes([*out, number])


def _field(number: int, value: int | float | bytes) -> bytes:
    """A protobuf field: a whole number, a 32-bit float or bytes."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a file of ranks, in order of their ranks 0, 1, ..."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranked[rank] for rank in range(len(ranked))]


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model with the ids of ``tokens``, and after them one for unknown characters."""
    normal, unknown = 1, 2
    pieces = [(_characters(token), -float(rank), normal) for rank, token in enumerate(tokens)]
    pieces.append(("<unk>", 0.0, unknown))
    model = b"".join(
        _field(1, _field(1, piece.encode()) + _field(2, score) + _field(3, kind)) for piece, score, kind in pieces
    )
    bpe = 2
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(tokens))
    # No normalisation: no character map, no blank in front, all blanks kept as they are.
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return model + _field(2, trainer) + _field(3, normalizer)


def _characters(data: bytes) -> str:
    return data.decode("latin-1").translate(_TO_CHARACTERS)


class ByteBpe:
    """Encoder and decoder for one vocabulary. Ids travel as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        tokens = read_ranks(path)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(tokens))
        # A word that is a token keeps its id, even where merging its bytes pair by pair would end elsewhere.
        self.whole = {token: struct.pack("<I", rank) for rank, token in enumerate(tokens)}
        pieces = map(self.model.id_to_piece, range(len(tokens)))
        self.token_bytes = np.array([piece.translate(_TO_BYTES).encode("latin-1") for piece in pieces], dtype=object)
        self.split = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, bytes] = {}

    def _encode_word(self, word: str) -> bytes:
        data = word.encode()
        if data not in self.whole:
            return np.array(self.model.encode(_characters(data)), dtype="<u4").tobytes()
        return self.whole[data]

    def encode(self, text: str) -> bytes:
        matches, out = self.split.finditer(text), []
        while words := [match.group() for match in islice(matches, WORDS_AT_A_TIME)]:
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
            for word in words:
                if word not in self.known:
                    self.known[word] = self._encode_word(word)
            out.append(b"".join(map(self.known.__getitem__, words)))
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(self.token_bytes[np.frombuffer(ids, dtype="<u4")])


@lru_cache(maxsize=1)
def load_vocabulary(path: str) -> ByteBpe:
    """The vocabulary at ``path``, kept for the next task of the same worker."""
    return ByteBpe(path)


def _in_slices(batch: pa.RecordBatch, column: str, change):
    """Slices of ``batch``, each with what ``change`` makes of its values of ``column``, a few megabytes at a time."""
    start, size, made = 0, 0, []
    for value in batch[column]:
        made.append(change(value.as_py()))
        size += len(made[-1])
        if size >= BATCH_BYTES:
            yield batch.slice(start, len(made)), pa.array(made, pa.binary())
            start, size, made = start + len(made), 0, []
    yield batch.slice(start), pa.array(made, pa.binary())


def _encode(path: str):
    """Task that turns texts into ids."""

    def run(batches):
        bpe = load_vocabulary(path)
        for batch in batches:
            for rows, ids in _in_slices(batch, "text", lambda text: bpe.encode((text or b"").decode(errors="replace"))):
                yield pa.RecordBatch.from_arrays([rows["id"], ids], ["id", "ids"])

    return run


def _decode(path: str):
    """Task that adds the bytes that ids stand for."""

    def run(batches):
        bpe = load_vocabulary(path)
        for batch in batches:
            for rows, text in _in_slices(batch, "ids", lambda ids: bpe.decode(ids or b"")):
                yield pa.RecordBatch.from_arrays([rows["id"], rows["ids"], text], ["id", "ids", "text"])

    return run


def _vocabulary_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_texts(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text, without special tokens.

    ``vocabulary`` is a file of byte-pair ranks that every executor has (default:
    byte_bpe_multi_50k.tiktoken in the folder ``TOKENIZER_DIR``). Returns ``id``
    and ``ids``, the latter as little-endian unsigned 32-bit integers. A null or
    empty text has no ids; bytes that are not UTF-8 become U+FFFD. Rows that
    repeat an id, or have none, are encoded like any other. An empty table gives
    an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(_encode(_vocabulary_path(vocabulary)), "id long, ids binary")


def decode_ids(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``text``, the bytes that ``ids`` stand for, to rows from ``encode_texts``.

    Ids cut from the middle of a text may start or end within a character, so
    the result is binary. Null ids give no bytes.
    """
    rows = encoded.select("id", "ids")
    return rows.mapInArrow(_decode(_vocabulary_path(vocabulary)), "id long, ids binary, text binary")
