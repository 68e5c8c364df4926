"""Compression classifiers: accuracy on held-out documents and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatlake.llm.compression import first_by_hash
from chatlake.llm.language_id import identify_language
from chatlake.llm.quality import score_quality
from chatlake.llm.texts import pieces_from_all_over
from chatlake.llm.toxicity import ToxicityModel, score_toxicity
from tests.llm.samples import documents, words

# Words made up for the test; they stand for abuse.
ABUSE = ["zorkwit", "blivvet", "quaxnob", "drumpelt"]


def toxic_text(rng, toxic):
    text = words(rng, rng.randint(30, 200), "abcdefghilmnorstu").split()
    for _ in range(3 * toxic):
        text.insert(rng.randrange(len(text)), rng.choice(ABUSE))
    return " ".join(text)


def poor_text(rng, good):
    text = words(rng, rng.randint(20, 200))
    return text if good else " ".join(word.upper() + "$$$" for word in text.split())


@pytest.mark.parametrize(("score", "label", "write"), [(score_toxicity, "toxic", toxic_text), (score_quality, "quality", poor_text)])
def test_held_out_documents_are_told_apart(spark, score, label, write):
    rng = random.Random(8)
    truth = [rng.randint(0, 1) for _ in range(400)]
    docs = documents(spark, [write(rng, t) for t in truth])
    labels = spark.createDataFrame([(i, t, "x") for i, t in enumerate(truth[:250], 1)], f"doc_id long, {label} int, text string")
    found = {r["document"]["doc_id"]: r["score"] for r in score(docs, labels).collect()}
    assert np.mean([(found[i] >= 0.5) == (truth[i - 1] == 1) for i in range(251, 401)]) > 0.95


def test_sample_is_taken_without_sorting_a_class(spark):
    labels = spark.range(9000).selectExpr("id", "if(id % 9 = 0, 1, if(id % 9 = 1, null, 0)) AS label")
    chosen = first_by_hash(labels, "label", (4000, 2000))
    assert {r["label"]: r["count"] for r in chosen.groupBy("label").count().collect()} == {0: 4000, 1: 1000}
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert plan.count("TakeOrderedAndProject") >= 2 and "Window" not in plan


def test_abuse_in_a_rare_language_is_found():
    """One toxic text in fifty is in another language, whose abuse (made up for the test) has a stem with many endings."""
    rng = random.Random(12)

    def rare_text(toxic):
        text = words(rng, 80, "éèêçñíóäöü").split()
        for _ in range(5 * toxic):
            text.insert(rng.randrange(len(text)), "vråkul" + words(rng, 1, "éèêçñíóäöü"))
        return " ".join(text)

    texts = {t: [toxic_text(rng, t) for _ in range(n)] + [rare_text(t) for _ in range(n // 50)] for t, n in ((0, 1200), (1, 400))}
    scores = ToxicityModel.fit(texts).scorer()
    assert np.mean(scores([rare_text(1) for _ in range(50)]) >= 0.5) > 0.9
    assert np.mean(scores([rare_text(0) for _ in range(50)]) >= 0.5) < 0.1


@pytest.mark.parametrize(("score", "label"), [(score_toxicity, "toxic"), (score_quality, "quality")])
def test_odd_rows_have_scores(spark, score, label):
    docs = documents(spark, ["some words", None, "", "x" * 200_000, "\x00 \n", "some words"])
    for known in ([(1, 1), (2, 0), (3, 0), (4, 0), (5, None), (9, 1)], [(1, 1)], []):
        labels = spark.createDataFrame(known, f"doc_id long, {label} int")
        found = {r["document"]["doc_id"]: r["score"] for r in score(docs.unionByName(docs), labels).collect()}
        assert len(found) == 6 and all(0 <= s <= 1 for s in found.values())
        assert found[1] == found[6] and found[2] == found[3]
        assert score(docs.limit(0), labels).count() == 0


def test_labelled_texts_count_from_start_to_end(spark):
    """Only the last words of these made-up texts tell what they are."""
    rng = random.Random(13)
    filler = words(rng, 1500)
    good = lambda n: [f"{filler} {words(rng, 60, 'mnopq')}" for _ in range(n)]
    bad = lambda n: [f"{filler} {words(rng, 60, 'vwxyz')}" for _ in range(n)]
    docs = documents(spark, good(60) + bad(60) + [words(rng, 60, "mnopq"), words(rng, 60, "vwxyz")])
    labels = spark.range(1, 121).selectExpr("id AS doc_id", "cast(id <= 60 AS int) AS quality")
    found = {r["document"]["doc_id"]: r["score"] for r in score_quality(docs, labels).collect()}
    assert found[121] > 0.5 > found[122]
    langs = spark.createDataFrame([(i, "aa" if i <= 60 else "bb") for i in range(1, 121)], "doc_id long, own string")
    told = identify_language(docs.join(langs, "doc_id", "left"), F.col("own").isNotNull(), lang_col="own")
    assert {r["id"]: r["lang_pred"] for r in told.collect() if r["id"] > 120} == {121: "aa", 122: "bb"}


def test_pieces_come_from_all_over_a_text(spark):
    texts = ["abcdefghij" * 10, "short", "", None, "x" * 21]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(pieces_from_all_over(F.col("text"), 20, 4)).collect()
    assert [r[0] for r in found] == ["abcde\nbcdef\ndefgh\nfghij", "short", "", None, "\n".join(["xxxxx"] * 4)]
