"""Telling words and topics of made-up messages, against plain counting and planted topics."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime

import pytest

from chatlake import schemas
from chatlake.operators import vocabulary

SITE = "https://chat.example.net/transcript"


def captures(spark, pages):
    """Captures of pages given as (path, [(message id, markup)], end of the page)."""
    rows = []
    for seq, (path, messages, end) in enumerate(pages):
        blocks = "".join(
            '<div class="monologue"><div class="signature"><div class="username"><a href="/users/5/ann">ann</a></div></div>'
            f'<div class="message" id="message-{number}"><div class="content">{text}</div></div></div>'
            for number, text in messages
        )
        rows.append((seq, f"{SITE}/{path}", 1, datetime(2024, 5, 1), f"<html>{blocks}{end}"))
    return spark.createDataFrame(rows, schemas.PAGE_CAPTURES)


def test_monthly_words_match_plain_counts(spark):
    draw = random.Random(3)
    texts = {
        number: (1 + number % 3, " ".join(draw.choices(["snow", "plan", "tea", "Éclair"] + ["sun"] * (number % 3) * 3, k=4)))
        for number in range(60)
    }
    pages = [(f"7/2024/{month}/2/0-3", [(number, f"<b>{text.upper()}</b>!")], "</html>") for number, (month, text) in texts.items()]
    pages = [("7/2024/3/1", [(1, "replaced later")], "</html>")] + pages
    pages += [("7/2024/1/5", [(900, "cut")], ""), ("7", [(901, "landing")], "</html>"), ("7/2024/13/1", [(902, "nomonth")], "</html>")]
    pages += [("7/2024/1/6", [(903, "...")], "</html>")]

    sizes, everywhere, counts = Counter(), Counter(), Counter()
    for month, text in texts.values():
        sizes[month] += 1
        for word in set(text.lower().split()):
            everywhere[word] += 1
            counts[month, word] += 1
    want = []
    for month in sizes:
        scores = [
            (-round(n * math.log(n * len(texts) / (sizes[month] * everywhere[word])), 6), word, n)
            for (m, word), n in counts.items() if m == month
        ]
        kept = sorted(row for row in scores if row[0] < 0)[:2]
        want += [(month, rank, word, n, -score) for rank, (score, word, n) in enumerate(kept, 1)]
    found = [(r.month.month, r.rank, r.word, r.messages, r.score) for r in vocabulary.monthly_words(captures(spark, pages), k=2).collect()]
    assert [r[:4] for r in sorted(found)] == [r[:4] for r in sorted(want)]
    assert [r[4] for r in sorted(found)] == pytest.approx([r[4] for r in sorted(want)], abs=2e-6)


def test_topics_find_words_that_go_together(spark):
    draw = random.Random(5)
    baking = [f"dough{letter}" for letter in "abcdefghijkl"]
    sailing = [f"harbour{letter}" for letter in "abcdefghijkl"]
    pages = []
    for day in range(1, 29):
        for room, words in ((1, baking), (2, sailing)):
            pages.append((f"{room}/2024/1/{day}", [(1000 * room + 20 * day + n, "the " + " ".join(draw.sample(words, 6))) for n in range(10)], "</html>"))
    pages.append(("3/2024/1/1", [(1, "the")], "</html>"))
    found = vocabulary.message_topics(captures(spark, pages), topics=2, words=8, common_share=0.4).collect()
    assert {r.room_id for r in found} == {1, 2} and {r.messages for r in found} == {280}
    main = {r.room_id: r for r in found if r.share > 0.8}
    assert set(main[1].words) < set(baking) and set(main[2].words) < set(sailing)


def test_no_messages_give_no_words(spark):
    empty = captures(spark, [])
    assert vocabulary.monthly_words(empty).count() == 0
    assert vocabulary.message_topics(empty).count() == 0
