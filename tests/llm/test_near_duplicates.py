"""Near duplicates against all pairs, and components against a union-find."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from chatlake.llm import near_duplicates as near
from chatlake.llm.components import connected_components
from tests.llm.samples import ascii_lower, documents, words


def union(pairs, ids):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {i: find(i) for i in ids}


def shingles(text, n):
    found = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
    return {tuple(found[i : i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


def edited(rng, text, changes):
    out = text.split(" ")
    for _ in range(changes):
        out[rng.randrange(len(out))] = words(rng, 1)
    return " ".join(out)


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_groups_match_all_pairs(spark, size, percent):
    rng = random.Random(size)
    texts = [words(rng, rng.randint(1, 60)) for _ in range(60)]
    for base, copies in ((words(rng, 150), 90), (words(rng, 30), 25), (words(rng, 9), 20)):
        texts += [edited(rng, base, rng.randint(0, 6)) for _ in range(copies)]
    chain = words(rng, 80).split()
    texts += [" ".join(chain[i : i + 60]) for i in range(0, 20, 2)]
    texts += [None, "", " \t\n", "one", "ONE", "one two", "One\x0btwo", "É a b c d e", "é a b c d e", texts[70], texts[70].upper()]
    rng.shuffle(texts)
    sets = {i: shingles(text, size) for i, text in enumerate(texts, 1)}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = union(links, sets)
    found = near.near_duplicates(documents(spark, texts), words=size, percent=percent).collect()
    assert sorted(map(tuple, found)) == sorted((i, len(sets[i]), expected[i]) for i in sets)


def test_odd_rows(spark):
    docs = documents(spark, ["same words here", "same words here", "other"])
    nameless = spark.createDataFrame([(None, "same words here")], "doc_id long, text string")
    found = near.near_duplicates(docs.unionByName(docs).unionByName(nameless, allowMissingColumns=True)).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1), (2, 1, 1), (3, 1, 3)]
    assert near.near_duplicates(docs.limit(0)).count() == 0


def test_word_hashes_do_not_depend_on_where_long_texts_are_cut():
    rng = random.Random(1)
    text = words(rng, 400_000).encode()
    whole = near._word_hashes(text)
    assert len(whole) == 400_000
    later = near._word_hashes(text[text.index(b" ", 1000) :])
    assert (whole[-len(later) :] == later).all()
    long_word = b"x" * (3 << 20)
    assert (near._word_hashes(b"a " + long_word + b"  b") == near._word_hashes(b"a\n" + long_word + b" b")).all()
    assert len(np.unique(whole)) == len(set(text.split()))


def test_components_match_union_find(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(0, 64)] + [(100, i) for i in range(101, 400)]
    links += [(rng.randint(500, 900), rng.randint(500, 900)) for _ in range(250)]
    ids = {i for link in links for i in link}
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert {i: found.get(i, i) for i in ids} == union(links, ids)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("fragments", [1, 16, 300_000])
def test_dealing_keeps_every_shingle_and_knows_every_document(fragments):
    rng = random.Random(fragments)
    texts = [b"", *(words(rng, rng.randint(1, 300)).encode() for _ in range(200))]
    batch = pa.RecordBatch.from_pydict({"id": pa.array(range(-5, len(texts) - 5), pa.int64()), "text": pa.array(texts, pa.binary())})
    dealt = pa.Table.from_batches(near._deal(5, fragments)([batch]))
    assert len(set(dealt["fragment"].to_pylist())) == len(dealt) and max(dealt["fragment"].to_pylist()) < fragments
    counted = pa.concat_tables(near._count_own(dealt.slice(row, 1)) for row in range(len(dealt))).group_by("id")
    sums = counted.aggregate([("size", "sum"), ("copies", "sum")]).to_pylist()
    assert {row["id"]: (row["size_sum"], row["copies_sum"]) for row in sums} == {
        number - 5: (len(shingles(text.decode(), 5)), 1) for number, text in enumerate(texts)
    }
