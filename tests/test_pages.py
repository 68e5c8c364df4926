"""Page extraction on hand-written pages (made up for the tests, not real captures)."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import types as T

from chatlake.functions import html, pages
from chatlake.operators import extract

# A made-up transcript page covering the field rules.
TRANSCRIPT = """<!DOCTYPE html><html><body><div id="main">
<a href="/transcript/7/2024/1/1">first day</a>
<link rel="next" href="/transcript/7/2024/1/3">
<div class="pager"><a href="/transcript/7/2024/1/2/0-12">0-12</a><a href="/transcript/7/2024/1/2/12-24">12-24</a></div>
<span class="room-name"><a href="/rooms/9/old">Old</a></span>
<span class="room-name"><a href="/rooms/7/lobby">Lobby &amp; Co</a></span>
<div id="transcript">
<div class="monologue"><div class="signature"><div class="username"><a href="/users/11/ann">Ann &amp; co </a></div></div>
<div class="message" id="message-100"><div class="content">  hi <b>there</b> &amp; more  </div></div>
<div class="message" id="message-101"><a class="reply-info" href="/transcript/message/100#100"></a><span class="edits"></span><div class="content">reply</div><span class="stars user-star"><span class="times"></span></span></div>
</div>
<div class="monologue"><div class="signature"><div class="username"><a href="/users/x/bad">Bad</a></div></div>
<div class="message" id="message-102"><div class="content">anon</div><span class="stars owner-star"><span class="times">5</span></span></div>
</div>
</div>
<div class="message" id="message-103"><div class="content">outside</div></div>
</div></body></html>"""


def test_transcript_fields():
    parsed = pages.parse_transcript(TRANSCRIPT, landing=True)
    assert parsed["error"] is None
    m = {x["id"]: x for x in parsed["messages"]}
    assert [x["id"] for x in parsed["messages"]] == [100, 101, 102, 103]
    assert (m[100]["owner_user_id"], m[100]["owner_user_name"]) == (11, "Ann & co ")
    assert m[100]["content"] == "hi <b>there</b> &amp; more"
    assert (m[100]["stars"], m[100]["starred"], m[100]["edited"], m[100]["edits"], m[100]["pins"]) == (0, False, False, 0, 0)
    assert (m[101]["parent_message_id"], m[101]["edited"], m[101]["edits"]) == (100, True, None)
    assert (m[101]["stars"], m[101]["starred_by_you"], m[101]["pinned"]) == (1, True, False)
    assert (m[102]["owner_user_id"], m[102]["owner_user_name"]) == (0, "unknown")
    assert (m[102]["stars"], m[102]["pinned"], m[102]["pins"]) == (5, True, None)
    assert m[103]["in_transcript"] is False and m[100]["in_transcript"] is True
    assert (parsed["room_id"], parsed["room_name"]) == (7, "Lobby & Co")
    assert parsed["room_ok"] is False
    kinds = [(x["kind"], x["href"]) for x in parsed["links"]]
    assert kinds == [
        ("first", "/transcript/7/2024/1/1"),
        ("next", "/transcript/7/2024/1/3"),
        ("pager", "/transcript/7/2024/1/2/0-12"),
        ("pager", "/transcript/7/2024/1/2/12-24"),
    ]
    blocks = parsed["monologues"]
    assert [(b["owner_user_id"], b["owner_user_name"]) for b in blocks] == [(11, "Ann & co "), (None, "Bad")]
    assert blocks[0]["first_content"] == "hi <b>there</b> &amp; more"


def test_transcript_rejects():
    two_replies = TRANSCRIPT.replace('<div class="content">reply</div>', '<a class="reply-info" href="#1"></a><div class="content">reply</div>')
    assert "reply" in pages.parse_transcript(two_replies)["error"]
    bad_id = TRANSCRIPT.replace("message-103", "message-x3")
    assert pages.parse_transcript(bad_id)["error"] is not None
    two_stars = TRANSCRIPT.replace('<div class="content">anon</div>', '<span class="stars"></span><div class="content">anon</div>')
    assert "star" in pages.parse_transcript(two_stars)["error"]


# A made-up history page: current version, two revisions and pin paragraphs.
HISTORY = """<div id="content"><div class="monologue"><div class="username"><a href="/users/5/eve">Eve</a></div>
<div class="message"><a name="42" href="/transcript/3?m=42#42"></a><div class="content"> now </div>
<span class="stars owner-star"><span class="times">2</span></span></div></div>
<p><span class="stars owner-star"></span><a href="/users/8/bo">Bo</a></p>
<p><span class="stars owner-star"></span><a href="/users/9/cy">Cy</a></p>
<p>History</p>
<p><span class="stars owner-star"></span><a href="/users/10/di">Di</a></p>
<div class="monologue"><div class="username"><a href="/users/6/fay">Fay</a></div><div class="content"><b>edited:</b> *a &lt;b&gt;* </div></div>
<div class="monologue"><div class="username"><a href="/users/5/eve">Eve</a></div><div class="content"><b>said:</b> x</div></div>
</div>"""


def test_history_fields():
    h = pages.parse_history(HISTORY)
    assert (h["id"], h["room_id"], h["owner_user_id"], h["stars"], h["pin_marker"]) == (42, 3, 5, 2, True)
    assert h["content"] == "now" and h["content_source"] == "*a <b>*"
    assert [r["label"] for r in h["revisions"]] == ["edited:", "said:"]
    assert [(p["is_pin"], p["user_id"]) for p in h["paragraphs"]] == [(True, 8), (True, 9), (False, None), (True, 10)]


def test_edit_and_pin_summaries(spark):
    from chatlake.operators import enrich

    row = {**pages.parse_history(HISTORY), "seq": 1, "captured_at": None}
    df = spark.createDataFrame([row], extract.PARSED_HISTORY)
    e = enrich.edit_summary(df).collect()[0]
    assert (e.edited, e.edits, e.editor_user_id) == (True, 1, 6)
    p = enrich.pin_summary(df).collect()[0]
    assert (p.pinned, p.pins, p.pinner_user_ids) == (True, 2, [8, 9])


def test_profile_and_room_pages():
    prof = pages.parse_profile('<h1>Zo&euml; </h1><div class="user-status">mod ♦</div><div class="user-message-count-xxl">12</div>')
    assert prof == {"name": "Zoë ", "is_moderator": True, "message_count": 12, "room_count": None, "reputation": -1}
    assert pages.parse_profile("<p>no heading</p>") is None
    room = pages.parse_room_info(
        '<div class="roomcard-xxl"><h1>R</h1><img title="Site"><p> d &amp; <b>x</b> </p><a class="tag">t1</a><a class="tag">t2</a></div>'
        '<div class="room-user-count-xxl">3</div><div id="room-ownercards"><div class="usercard"><a href="/users/4/q">Q</a></div></div>'
    )
    assert room["description"] == "d &amp; <b>x</b>" and room["tags"] == ["t1", "t2"] and room["parent_site_name"] == "Site"
    assert (room["owner_user_ids"], room["owner_user_names"], room["user_count"], room["message_count"]) == ([4], ["Q"], 3, None)


def test_present_and_pingable_users(spark):
    # Made-up room pages.
    body = (
        "<script>a</script><script></script><script>b</script><script>\nCHAT.RoomUsers.initPresent([\n"
        '{id: 7, name: ("bot"), last_post: 1},\n\n{id: 8, name: ("Zo\\u00eb")}\n]);\n</script>'
    )
    rows = [
        (1, "https://chat.example.net/rooms/5", 5, None, body),
        (2, "https://chat.example.net/rooms/pingable/5", 5, None, '[["7", "bot", 1], [8, "Zo\\u00eb"], ["x"]]'),
        (3, "https://chat.example.net/rooms/pingable/6", 6, None, "not json"),
    ]
    df = spark.createDataFrame(rows, "seq bigint, url string, entity_id bigint, captured_at timestamp, body string")
    present = [tuple(r) for r in extract.extract_present_users(df).orderBy("pos").collect()]
    assert present == [(1, 5, 0, 7, "bot"), (1, 5, 1, 8, "Zo\\u00eb")]
    ping = [tuple(r) for r in extract.extract_pingable_users(df).orderBy("pos").collect()]
    assert ping == [(2, 5, 0, 7, "bot"), (2, 5, 1, 8, "Zoë"), (2, 5, 2, None, None)]


def test_few_pages_are_held_parsed_at_a_time():
    taken = []

    def parse_row(row):
        taken.append(row["seq"])
        return {"seq": row["seq"]} if row["seq"] % 10 else None

    pages_in = pa.RecordBatch.from_pydict({"seq": list(range(1000))})
    parsed = extract._arrow_mapper(parse_row, T.StructType([T.StructField("seq", T.LongType())]))(iter([pages_in]))
    rows, held = [], []
    for batch in parsed:
        rows.extend(batch["seq"].to_pylist())
        held.append(len(taken) - sum(held))
    assert max(held) <= 16
    assert rows == [seq for seq in range(1000) if seq % 10]


def test_plain_tags_need_no_standard_parser_and_read_the_same(monkeypatch):
    """The markup is made up for this test; half of it is damaged on purpose."""
    plain = '<div class="message b b" id="message-7">\n<p class=""><b>x</b> &amp; <a href="/users/5/ann">ann</a><ul><li>y</li></ul><img src="z"></div>'
    odd = "<div class='m' ID=1 id=2><p>a<p>b<br/><script>if (a</b>) '<div class=\"no\">'</script><a href=\"?a&amp;b\">c</ a><i <b>d</div></p>" + plain + '<div class="cut'
    standard = []
    real = html.HTMLParser.parse_starttag
    monkeypatch.setattr(html.HTMLParser, "parse_starttag", lambda self, i: standard.append(i) or real(self, i))

    def tree(source):
        return [(n.tag, n.attrs, n.inner_html(source), n.classes, n.idx, n.last, n.parent.idx, n.text()) for n in html.parse(source).iter()]

    found = tree(plain)
    assert len(found) == 7 and not standard
    found += tree(odd)
    for pattern in ("PLAIN_START", "PLAIN_END"):
        monkeypatch.setattr(html, pattern, re.compile("(?!)"))
    assert found == tree(plain) + tree(odd)
