"""Round trip: messages rendered as transcript pages extract back to the same fields.

The pages are rendered here from generated rows (made up for the test), in
the markup the extractor reads; names and content include entities, markup
characters, non-ASCII text and surrounding spaces.
"""

from __future__ import annotations

from html import escape

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chatlake.functions import pages
from chatlake.operators import extract

texts = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), min_size=1, max_size=30)

message = st.fixed_dictionaries(
    {
        "owner_user_id": st.integers(min_value=1, max_value=10**9),
        "owner_user_name": texts,
        "content": texts,
        "parent_message_id": st.none() | st.integers(min_value=1, max_value=10**9),
        "edited": st.booleans(),
        "stars": st.integers(min_value=0, max_value=50),
        "starred_by_you": st.booleans(),
        "pinned": st.booleans(),
    }
)


def render(rows) -> str:
    blocks = []
    for i, m in enumerate(rows):
        parts = [f'<div class="message" id="message-{1000 + i}">']
        if m["parent_message_id"] is not None:
            parts.append(f'<a class="reply-info" href="/transcript/message/{m["parent_message_id"]}#{m["parent_message_id"]}"></a>')
        if m["edited"]:
            parts.append('<span class="edits"></span>')
        parts.append(f'<div class="content">{escape(m["content"])}</div>')
        if m["stars"] or m["starred_by_you"] or m["pinned"]:
            cls = "stars" + (" user-star" if m["starred_by_you"] else "") + (" owner-star" if m["pinned"] else "")
            times = "" if m["stars"] == 1 else str(m["stars"])
            parts.append(f'<span class="{cls}"><span class="times">{times}</span></span>')
        parts.append("</div>")
        user = f'<a href="/users/{m["owner_user_id"]}/x">{escape(m["owner_user_name"])}</a>'
        blocks.append(
            f'<div class="monologue"><div class="signature"><div class="username">{user}</div></div>'
            f'<div class="messages">{"".join(parts)}</div></div>'
        )
    return f'<html><body><div id="main"><div id="transcript">{"".join(blocks)}</div></div></body></html>'


def expected(m):
    stars = m["stars"] if (m["stars"] or m["starred_by_you"] or m["pinned"]) else 0
    return {
        "owner_user_id": m["owner_user_id"],
        "owner_user_name": m["owner_user_name"],
        "content": escape(m["content"]).strip(),
        "parent_message_id": m["parent_message_id"],
        "edited": m["edited"],
        "edits": None if m["edited"] else 0,
        "stars": stars,
        "starred": stars > 0,
        "starred_by_you": m["starred_by_you"],
        "pinned": m["pinned"],
        "pins": None if m["pinned"] else 0,
    }


@settings(max_examples=60, deadline=None)
@given(st.lists(message, min_size=1, max_size=8))
def test_rendered_page_extracts_back(rows):
    parsed = pages.parse_transcript(render(rows))
    assert parsed["error"] is None and parsed["room_ok"]
    got = [{k: m[k] for k in expected(rows[0])} for m in parsed["messages"]]
    assert got == [expected(m) for m in rows]


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(message, min_size=1, max_size=5), min_size=1, max_size=6))
def test_spark_extraction_equals_page_rules(spark, docs):
    rows = [(i, f"https://chat.example.net/transcript/1/2024/1/{i + 1}", 1, None, render(d)) for i, d in enumerate(docs)]
    df = spark.createDataFrame(rows, "seq bigint, url string, entity_id bigint, captured_at timestamp, body string")
    got = sorted((r.seq, r.pos, r.owner_user_name, r.content, r.stars) for r in extract.extract_messages(extract.parse_transcript_pages(df)).collect())
    want = sorted((i, p, m["owner_user_name"], escape(m["content"]).strip(), expected(m)["stars"]) for i, d in enumerate(docs) for p, m in enumerate(d))
    assert got == want
