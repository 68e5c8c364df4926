"""Search, reply network, missing messages and monthly loads, against plain Python. All messages and pages are made up."""

from __future__ import annotations

import math
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatlake import schemas
from chatlake.operators import enrich, influence, search
from chatlake.plans import loads
from chatlake.sources import storage

SITE = "https://chat.example.net"


def test_search_ranks_by_word_weights(spark):
    texts = {1: "<b>Tea</b> time", 2: "tea, tea & cake", 3: "cake", 4: "", 5: None, 6: "tea time", 7: "nothing here"}
    messages = spark.createDataFrame(list(texts.items()), "id long, content string")
    phrases = spark.createDataFrame([(" TEA!",), (" TEA!",), ("tea cake",), ("?",), (None,), ("absent",)], "phrase string")
    words = {1: ["tea", "time"], 2: ["tea", "tea", "cake"], 3: ["cake"], 6: ["tea", "time"], 7: ["nothing", "here"]}
    mean = sum(map(len, words.values())) / len(words)

    def score(doc, asked):
        total = 0
        for word in asked:
            holders, times = sum(word in other for other in words.values()), doc.count(word)
            total += math.log(1 + (len(words) - holders + 0.5) / (holders + 0.5)) * 2.2 * times / (times + 1.2 * (0.25 + 0.75 * len(doc) / mean))
        return round(total, 6)

    expected = []
    for phrase, asked in ((" TEA!", ["tea"]), ("tea cake", ["tea", "cake"])):
        hits = sorted((-score(doc, asked), i) for i, doc in words.items() if set(doc) & set(asked))
        expected += [(phrase, rank, i, -value) for rank, (value, i) in enumerate(hits[:2], 1)]
    found = search.search_messages(messages, phrases, k=2).orderBy("phrase", "rank").collect()
    assert [tuple(row)[:3] for row in found] == [row[:3] for row in expected]
    assert [row["score"] for row in found] == pytest.approx([row[3] for row in expected], abs=2e-6)


def test_reply_influence_is_the_exact_solution(spark):
    # id, owner, parent: user 4 never answers; replies to oneself, to the unknown user and to missing messages don't count
    rows = [(1, 1, None), (2, 2, 1), (3, 3, 1), (4, 1, 2), (5, 4, None), (6, 2, 5), (7, 2, 3), (8, 1, 1), (9, 0, 1), (10, 5, 9), (11, 5, 99), (12, 2, 1)]
    found = influence.reply_influence(spark.createDataFrame(rows, "id long, owner_user_id long, parent_message_id long")).collect()
    replies = np.zeros((4, 4))
    for sender, receiver in ((2, 1), (3, 1), (1, 2), (2, 4), (2, 3), (2, 1)):
        replies[receiver - 1, sender - 1] += 1
    sent = replies.sum(axis=0)
    moves = np.where(sent > 0, replies / np.maximum(sent, 1), 1 / 4)
    exact = np.linalg.solve(np.eye(4) - 0.85 * moves, np.full(4, 0.15 / 4))
    assert {row["user_id"]: row["replies_received"] for row in found} == {1: 3, 2: 1, 3: 1, 4: 1}
    assert [row["score"] for row in sorted(found)] == pytest.approx(exact, rel=0.001)


def test_reply_influence_without_replies(spark):
    assert influence.reply_influence(spark.createDataFrame([(1, 1, None)], "id long, owner_user_id long, parent_message_id long")).count() == 0


def test_missing_messages(spark):
    stored = spark.createDataFrame([(1, None), (2, 1), (3, 50), (4, 50)], "id long, parent_message_id long")
    shown = spark.createDataFrame([(1, "a", 1), (60, "old", 1), (60, "new", 2)], "id long, url string, seq long")
    feed = spark.createDataFrame([(2,), (50,), (70,)], "id long")
    found = sorted(map(tuple, enrich.missing_messages(stored, shown, feed).collect()))
    assert found == [(50, None, True, 2), (60, "new", False, 0), (70, None, True, 0)]


def test_monthly_runs_share_one_store(spark, tmp_path):
    def page(seq, month, *ids, end="</html>"):
        messages = "".join(f'<div class="message" id="message-{i}"><div class="content">{seq}</div></div>' for i in ids)
        block = f'<div class="monologue"><div class="signature"><div class="username"><a href="/users/5/ann">ann</a></div></div>{messages}</div>'
        return seq, f"{SITE}/transcript/1/2024/1/{seq}", 1, datetime(2024, month, 1), f"<html>{block}{end}"

    rows = [page(1, 1, 10, 11), page(9, 1, 12), page(2, 2, 11, 12, 13), page(3, 2, 14, end=""), (4, f"{SITE}/transcript/1", 1, datetime(2024, 4, 1), None)]
    pages = spark.createDataFrame(rows, schemas.PAGE_CAPTURES)
    expected = [(date(2024, 1, 1), 2, 0, 3, 0, 3), (date(2024, 2, 1), 2, 1, 1, 2, 4), (date(2024, 4, 1), 1, 1, 0, 0, 4)]
    for _ in range(2):  # a repeated run changes nothing
        loads.load_months(pages, str(tmp_path))
        assert sorted(map(tuple, loads.monthly_report(pages, str(tmp_path)).collect())) == expected
        kept = {row["id"]: row["content"] for row in loads.read_backfilled(spark, str(tmp_path)).collect()}
        assert kept == {10: "1", 11: "2", 12: "9", 13: "2"}


def test_monthly_runs_write_few_files(spark, tmp_path):
    miscounted = '<html><div class="monologue"><div class="message" id="message-1"><div class="content">id="message</div></div></div></html>'
    rows = [(seq, f"{SITE}/transcript/1/2024/1/{seq}", 1, datetime(2024, 1, 1), miscounted if seq % 2 else None) for seq in range(64)]
    kept = Path(storage.shared_root(spark).removeprefix("file:"))
    before = set(kept.rglob("part-*"))
    loads.load_months(spark.createDataFrame(rows, schemas.PAGE_CAPTURES), str(tmp_path))
    assert {name: len(list(tmp_path.glob(f"{name}/*/*.parquet"))) for name in ("rejects", "audit", "messages")} == {"rejects": 1, "audit": 1, "messages": 1}
    assert set(kept.rglob("part-*")) <= before


def test_a_month_kept_in_one_place_is_dealt_to_all_tasks(spark, tmp_path, monkeypatch):
    rows = [(seq, f"{SITE}/transcript/1/2024/1/{seq}", 1, datetime(2024, 1 + seq // 16, 1), None) for seq in range(128)]
    pages = spark.createDataFrame(rows, schemas.PAGE_CAPTURES)
    largest = []
    monkeypatch.setattr(loads, "backfill", lambda pages, *_, **__: largest.append(pages.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]))
    loads.load_months(pages, str(tmp_path))
    assert len(largest) == 8 and max(largest) <= 4


def test_a_month_is_read_and_dealt_once(spark, tmp_path):
    rows = [(seq, f"{SITE}/transcript/1/2024/1/{seq}", 1, datetime(2024, 1, 1), "<html></html>" if seq % 2 else "<html>") for seq in range(64)]
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    pages = spark.createDataFrame(rows, schemas.PAGE_CAPTURES).mapInArrow(counted, schemas.PAGE_CAPTURES)
    loads.backfill(pages.repartition(16), str(tmp_path), complete_only=True)
    assert reads.value == 64
    assert spark.read.parquet(f"{tmp_path}/rejects").count() == 32
