"""Byte-pair round trips, prefix tries and centroid clusters against plain versions."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import tiktoken

from chatlake.llm.byte_bpe import SPLIT_PATTERN, decode_ids, encode_texts, read_ranks
from chatlake.llm.centroids import cluster_vectors
from chatlake.llm.conversation_trie import conversation_trie
from chatlake.llm.tree_totals import subtree_totals
from tests.llm.samples import documents, words
from tests.llm.tries import plain_trie

TURNS = "conv_id long, turn long, role string, text string, name string, depth long"


def test_ids_are_those_of_the_vocabulary_and_decode_to_the_text(spark):
    rng = random.Random(8)
    texts = [words(rng, rng.randint(1, 300), "abcdeéßя語 '7") for _ in range(60)] + ["same text"] * 5
    texts += [None, "", "<|endoftext|>", "it's\x00 ▁▁ \U0001f600\n\n  x\r\n", "a" * 200_000, " " * 2_000_000, "\x1c\x85　 z"]
    docs = documents(spark, texts)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = {token: rank for rank, token in enumerate(read_ranks(path))}
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {r["id"]: r for r in decode_ids(encode_texts(docs)).collect()}
    assert len(found) == len(texts)
    for doc, text in enumerate(texts, 1):
        text = text or ""
        assert found[doc]["text"] == text.encode()
        ids = np.frombuffer(found[doc]["ids"], dtype="<u4").tolist()
        if len(text) < 1_000_000:  # the plain library refuses longer runs of blanks
            assert ids == plain.encode_ordinary(text)
    assert decode_ids(encode_texts(docs.limit(0))).count() == 0


def check_trie(spark, conversations, rows=None):
    rows = rows or [(c, turn, *t, "n", 0) for c, turns in conversations.items() for turn, t in enumerate(turns)]
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    key = lambda row: (row[1], row[0])
    assert sorted(map(tuple, conversation_trie(turns, ids).collect()), key=key) == sorted(plain_trie(conversations), key=key)


def test_trie_matches_brute_force(spark):
    """Made-up turns: bushy beginnings, long chains, whole copies and one conversation without turns."""
    rng = random.Random(9)
    turn = lambda: (rng.choice(["user", "assistant"]), words(rng, rng.randint(0, 3), "ab"))
    conversations = {c: [turn() for _ in range(rng.randint(1, 6))] for c in range(60)}
    long = [turn() for _ in range(90)]
    conversations |= {100: long, 101: long[:70] + [turn()], 102: long[:33], 103: [], 70_000: conversations[3], -5: conversations[3]}
    check_trie(spark, conversations)


def test_trie_of_odd_rows(spark):
    """Made-up turns with nulls, repeated rows and numbers, and no id."""
    rows = [(1, None, "user", "first", "n", 0), (1, 2, None, None, "n", 0), (1, 2, None, None, "n", 0), (2, 0, "user", "first", "n", 0),
            (2, 1, "", "", "n", 0), (3, 0, "b", "x", "n", 0), (3, 0, "a", "y", "n", 0), (None, 0, "user", "lost", "n", 0)]
    check_trie(spark, {1: [("user", "first"), ("", ""), ("", "")], 2: [("user", "first"), ("", "")], 3: [("a", "y"), ("b", "x")]}, rows)
    empty = spark.createDataFrame([], TURNS)
    assert conversation_trie(empty).count() == 0
    assert conversation_trie(empty, empty.select("conv_id")).count() == 0


def test_totals_of_trees_of_any_shape(spark):
    rng = random.Random(10)
    parents = {0: None, 1000: None} | {n: n - 1 if n < 200 else rng.randrange(max(0, n - 60), n) for n in range(1, 400)}
    depth, total = {}, dict.fromkeys(parents, 0)
    for node, parent in sorted(parents.items()):
        depth[node] = 0 if parent is None else depth[parent] + 1
        up = node
        while up is not None:
            total[up] += node
            up = parents[up]
    rows = [(n, p, depth[n], sum(q == n for q in parents.values()), n) for n, p in parents.items()]
    nodes = spark.createDataFrame(rows, "node long, parent long, depth long, children long, weight long")
    assert dict(map(tuple, subtree_totals(nodes, ["weight"]).collect())) == total


def plain_clusters(vectors, clusters, rounds):
    order = sorted(vectors, key=lambda row: (hashlib.sha256(f"2:{row[0]}".encode()).hexdigest(), row[1]))
    centroids = [list(vector) for _, vector in order[:clusters]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    for turn in range(rounds + 1):
        found = [min((distance(v, c), i) for i, c in enumerate(centroids)) for _, v in vectors]
        for cluster in {i for _, i in found} if turn < rounds else ():
            own = [v for (_, v), (_, i) in zip(vectors, found, strict=True) if i == cluster]
            centroids[cluster] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    inertia = [sum(d for d, i in found if i == cluster) for cluster in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(v[0], i, d, inertia[i], sum(inertia), digests[i]) for v, (d, i) in zip(vectors, found, strict=True)]


def test_clusters_match_brute_force(spark):
    rng = random.Random(11)
    vectors = [(i, [rng.randint(-9, 9) + 20 * (i % 5) for _ in range(6)]) for i in range(300)]
    vectors += [(300 + i, vectors[7][1]) for i in range(40)] + [vectors[3], (900, [10**9] * 6)]
    odd = [(901, None), (902, [1, None, 2, 3, 4, 5])]
    for rows, clusters in ((vectors, 12), (vectors[:3], 12)):
        table = spark.createDataFrame([(*row, 1, 2) for row in rows + odd], "vec_id long, vector array<long>, cluster long, id long").repartition(3)
        found = sorted(map(tuple, cluster_vectors(table, clusters).collect()))
        assert found == sorted(plain_clusters(rows, clusters, 5))
    assert cluster_vectors(table.limit(0)).count() == 0
