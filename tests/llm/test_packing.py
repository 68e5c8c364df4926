"""Packing: an exact round trip from pieces back to each document's ids."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from chatlake.llm.packing import pack_documents, packing_patterns
from tests.llm.samples import documents, words


def test_pieces_cover_every_document_and_never_overlap(spark):
    rng = random.Random(6)
    texts = [words(rng, rng.randint(1, 900)) for _ in range(150)] + ["same text"] * 40
    texts += [None, "", "<|endoftext|>", "Ünïcode 語 \U0001f600 \n\n  x", "a" * 30_000, " " * 5000, "a" + " " * 2_000_000 + "b<|endoftext|>c"]
    docs = documents(spark, texts)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], dtype="<u4") for i, t in enumerate(texts, 1)}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs.unionByName(docs.where("doc_id = 1"))).collect():
        by_doc[r["id"]].append((r["start"], r["length"]))
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
        assert r["ids_crc32"] == zlib.crc32(ids[r["id"]][r["start"] : r["start"] + r["length"]].tobytes())
        assert r["doc_tokens"] == len(ids[r["id"]])
    assert sorted(by_doc) == sorted(ids)
    for doc, pieces in by_doc.items():
        spans = [(s, s + n) for s, n in sorted(set(pieces))]
        assert spans[0][0] == 0 and spans[-1][1] == len(ids[doc])
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:], strict=False))
        assert len(pieces) == len(spans) * (2 if doc == 1 else 1)
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    assert sum(map(len, ids.values())) / (1024 * len(by_sequence)) > 0.97


def test_patterns_place_every_length_once():
    rng = random.Random(7)
    histogram = {length: rng.randint(1, 500) for length in range(1, 1025)}
    patterns = packing_patterns(histogram, 1024)
    placed = defaultdict(int)
    for pattern, count in patterns:
        assert sum(pattern) <= 1024
        for length in pattern:
            placed[length] += count
    assert placed == histogram
    assert len(patterns) < 4 * len(histogram)


def test_packing_an_empty_table(spark):
    assert pack_documents(documents(spark, ["x"]).limit(0)).count() == 0
