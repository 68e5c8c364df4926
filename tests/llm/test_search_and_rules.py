"""Vector search, URL rules, language and mixing against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from chatlake.llm import vector_search
from chatlake.llm.language_id import identify_language
from chatlake.llm.source_mixing import mix_sources, poisson_inverse
from chatlake.llm.url_rules import judge_urls
from tests.llm.samples import documents, words

VECTORS = "vec_id long, vector array<long>, id long, cell long"


def check_search(spark, rows, k=10):
    table = spark.createDataFrame([(i, v, 0, 0) for i, v in rows], VECTORS).repartition(4)
    valid = [(i, v) for i, v in rows if i is not None and v is not None and None not in v]
    expected = []
    for query, vector in {i: v for i, v in valid if i % 20 == 0}.items():
        scores = [(-sum(a * b for a, b in zip(vector, v)), i) for i, v in valid if i != query]
        expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    found = vector_search.top_inner_products(table, F.col("vec_id") % 20 == 0, k)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 100)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 3)
    rng = np.random.default_rng(2)
    centres = rng.integers(-800, 800, (6, 12))
    rows = [(i, [int(x) for x in centres[i % 6] + rng.integers(-90, 90, 12)]) for i in range(500)]
    rows += [(i, rows[40][1]) for i in range(500, 600)] + [(601, None), (602, [1, None]), (620, [0] * 12), (None, [1])]
    check_search(spark, [*rows, (640, []), (641, [900])])


def test_search_with_a_repeated_query_row(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(100, 8))
    rows = [(i, [int(x) for x in 1000 * point / np.linalg.norm(point)]) for i, point in enumerate(points)]
    check_search(spark, [*rows, rows[20], rows[20], rows[40]])


def test_search_with_few_or_no_rows(spark):
    check_search(spark, [(20, [1, 2]), (1, [3, 4]), (2, [0, 0])])
    check_search(spark, [(1, [3, 4])])
    check_search(spark, [(20, [3, 4])])


def test_longest_rule_wins(spark):
    rules = spark.createDataFrame(
        [("Shop.test", "/", "block"), ("shop.test", "/en/", "allow"), ("test", "/en/a/", "block"), ("one.test", "/", "allow"),
         ("one.test", "/", "block"), (None, "/", "block")], "host string, path string, verdict string")
    cases = {
        "http://shop.test/": ("shop.test", "/", "Shop.test/", "block"),
        "http://a.SHOP.test/en/x?y=/q/": ("a.shop.test", "/en/x", "shop.test/en/", "allow"),
        "http://shop.test/en/a/": ("shop.test", "/en/a/", "shop.test/en/", "allow"),
        "http://other.test/en/a/b://c/": ("other.test", "/en/a/b://c/", "test/en/a/", "block"),
        "http://workshop.test/x": ("workshop.test", "/x", None, "allow"),
        "http://shop.test": ("shop.test", "", None, "allow"),
        "http://shop.test?/en/": ("shop.test", "", None, "allow"),
        "x://one.test/\nz#/": ("one.test", "/\nz", "one.test/", "block"),
        "shop.test/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://" + "a." * 3000 + "shop.test/" + "b/" * 3000: ("a." * 3000 + "shop.test", "/" + "b/" * 3000, "Shop.test/", "block"),
    }
    urls = [url for url in cases for _ in range(2)]
    pages = spark.createDataFrame([(i, url, "h", "r") for i, url in enumerate(urls)], "page_id long, url string, host string, rule string")
    found = {r["page"]["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()}
    folded = {k: (*v[:2], v[2] and v[2].lower(), v[3]) for k, v in found.items()}
    assert folded == {i: (*cases[url][:2], cases[url][2] and cases[url][2].lower(), cases[url][3]) for i, url in enumerate(urls)}
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_language_of_held_out_documents(spark):
    rng = random.Random(4)
    letters = {"aa": "abcdefg", "bb": "efghijk", "cc": "lmnéèop"}
    texts = [words(rng, rng.randint(4, 300), letters[("aa", "bb", "cc")[i % 3]]) for i in range(120)]
    docs = documents(spark, texts, langs=("aa", "bb", "cc"))
    found = {r["id"]: r for r in identify_language(docs, F.col("doc_id") <= 60).collect()}
    right = [found[i + 1]["lang_pred"] == ("aa", "bb", "cc")[i % 3] for i in range(60, 120)]
    assert np.mean(right) > 0.95
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_language_of_odd_texts(spark):
    docs = documents(spark, ["abc abd", None, "", "12 34 !", "語", "x" * 100_000])
    found = {r["id"]: r["lang_pred"] for r in identify_language(docs, F.lit(True)).collect()}
    assert found == {1: "en", 2: "und", 3: "und", 4: "und", 5: "en", 6: "en"}
    assert {r["lang_pred"] for r in identify_language(docs, F.lit(False)).collect()} == {"und"}
    assert identify_language(docs.limit(0), F.lit(True)).count() == 0


def test_poisson_inverse_is_the_smallest_count_that_reaches():
    uniform = np.linspace(0.001, 0.999, 97)
    for rate in (0.2, 3.7):
        for u, count in zip(uniform, poisson_inverse(rate, uniform), strict=True):
            reached = [sum(math.exp(-rate) * rate**j / math.factorial(j) for j in range(n + 1)) for n in (count - 1, count)]
            assert reached[0] < u <= reached[1]
    assert abs(poisson_inverse(1e6, uniform).mean() - 1e6) < 100


def test_mixture_reaches_its_weights(spark):
    docs = documents(spark, ["t" * 50] * 6000, sources=("a", "a", "a", "a", "b", None))
    mixed = mix_sources(docs, {"a": 1.0, "b": 1.0, "none such": 5.0}).select("document.*", "copy", "shuffle_key")
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"a", "b"}
    assert all(abs(n - 3000) < 250 for n in counts.values())
    assert mixed.select("doc_id", "copy").distinct().count() == mixed.count()
    assert sorted(map(tuple, mixed.collect())) == sorted(
        map(tuple, mix_sources(docs.repartition(7), {"a": 1.0, "b": 1.0, "none such": 5.0}).select("document.*", "copy", "shuffle_key").collect()))


def test_mixture_of_odd_rows(spark):
    docs = documents(spark, [None, "", "abc"] * 200, sources=(None, "a"))
    assert mix_sources(docs).where("document.source is null").count() > 0
    assert mix_sources(docs, {}).count() == 0
    assert mix_sources(docs.limit(0)).count() == 0
