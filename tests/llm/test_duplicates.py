"""Repeated lines and equal texts against plain loops over the same rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np

from chatlake.llm import repeated_lines as lines
from chatlake.llm.exact_duplicates import exact_duplicates
from chatlake.llm.perfect_hash import LineIndex
from tests.llm.samples import ascii_lower, documents, words

BLANKS = " \t\n\x0b\x0c\r"


def line_key(line):
    key = ascii_lower(line.strip(BLANKS))
    return key if len(key) >= 10 else None


def expected_lines(rows):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and line_key(line):
                holders[line_key(line)].add(doc)
    out = []
    for doc, text in rows:
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if doc is None or not line_key(x) or min(holders[line_key(x)]) == doc]
        out.append((doc, "\n".join(kept), len(all_lines), len(all_lines) - len(kept)))
    return sorted(out, key=repr)


def check_lines(docs):
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    found = lines.drop_repeated_lines(docs)
    got = [(r["document"]["doc_id"], r["kept_text"], r["n_lines"], r["n_dropped"]) for r in found.collect()]
    assert sorted(got, key=repr) == expected_lines(rows)


def odd_texts():
    rng = random.Random(3)
    pool = [words(rng, 4) for _ in range(30)] + ["ÄÖÜ ÄÖÜ éé", "tiny", "éééééééééé", "ÉÉÉÉÉÉÉÉÉÉ"]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 9))) for _ in range(60)]
    texts += [None, "", "\n", "\n\n" + pool[0].upper() + " \t\r\n" + pool[0], "x" * 9, "y" * 10, " " + "Y" * 10 + "\x0b"]
    return [*texts, "\n".join(words(rng, 3) for _ in range(5000)), texts[0], texts[1]]


def test_repeated_lines_match_a_plain_loop(spark):
    check_lines(documents(spark, odd_texts()))


def test_repeated_lines_without_common_ones(spark, monkeypatch):
    monkeypatch.setattr(lines, "COMMON_LINES", 0)
    check_lines(documents(spark, odd_texts()))


def test_repeated_lines_with_repeated_and_missing_ids(spark):
    docs = documents(spark, ["a line of text\nand another line", "a line of text", None])
    nameless = spark.createDataFrame([(None, "a line of text")], "doc_id long, text string")
    check_lines(docs.unionByName(docs).unionByName(nameless, allowMissingColumns=True))


def test_repeated_lines_of_an_empty_table(spark):
    assert lines.drop_repeated_lines(documents(spark, ["x"]).limit(0)).count() == 0


def test_line_index_finds_every_key_and_no_other():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    index = LineIndex.from_row(LineIndex.build(keys[:, 0], keys[:, 1], np.arange(5000), np.arange(5000) * 3).to_row())
    known, owners = index.owners_of(keys[:, 0], keys[:, 1])
    assert known.all() and (owners == np.arange(5000) * 3).all()
    others = rng.integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    assert not index.owners_of(others[:, 0], others[:, 1])[0].any()


def check_equal(docs, hash_all=True):
    rows = [(r["doc_id"], ascii_lower(r["text"] or "")) for r in docs.collect()]
    groups = defaultdict(list)
    for doc, text in rows:
        groups[text].append(doc)
    expected = []
    for doc, text in rows:
        keep = max((x for x in groups[text] if x is not None), default=None)
        expected.append((doc, keep, len(groups[text]), doc == keep, hashlib.sha256(text.encode()).hexdigest()))
    assert sorted(map(tuple, exact_duplicates(docs, hash_all=hash_all).collect()), key=repr) == sorted(expected, key=repr)


def test_equal_texts_match_a_plain_loop(spark):
    rng = random.Random(5)
    prefix = words(rng, 40)
    texts = [prefix + words(rng, 1, "ab") for _ in range(80)] + [None, "", "", "É", "é", "ÀB", "Àb", "A" * 100_000, "a" * 100_000]
    check_equal(documents(spark, texts))


def test_equal_texts_with_repeated_and_missing_ids(spark):
    docs = documents(spark, ["same", "Same", "other"])
    nameless = spark.createDataFrame([(None, "same"), (None, "alone")], "doc_id long, text string")
    check_equal(docs.unionByName(docs).unionByName(nameless, allowMissingColumns=True))


def test_equal_texts_hashes_only_what_may_be_equal(spark):
    found = exact_duplicates(documents(spark, ["same", "same", "longer text"])).collect()
    assert {r["id"]: r["text_sha256"] is None for r in found} == {1: False, 2: False, 3: True}


def test_equal_texts_of_an_empty_table(spark):
    assert exact_duplicates(documents(spark, ["x"]).limit(0)).count() == 0
