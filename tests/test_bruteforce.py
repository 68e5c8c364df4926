"""More jobs checked against brute-force Python versions over the test tables."""

from __future__ import annotations

import json
from collections import deque

from pyspark.sql import functions as F

from chatlake.operators import crawl, events, extract, store
from chatlake.sources import tables
from tests.test_events import python_events


def test_posted_documents_match_python(spark, odd_dir):
    frames = tables.activity_frames(spark, odd_dir)
    rows = [(r.seq, r.room_id, r.payload) for r in frames.select("seq", "room_id", "payload").collect()]
    latest = {}
    for seq, pos, ev in python_events(rows):
        if ev.get("event_type") == 1 and ev.get("message_id") is not None:
            latest[ev["message_id"]] = ev
    want = {}
    for mid, ev in latest.items():
        edits, stars = ev.get("message_edits", 0), ev.get("message_stars", 0)
        pinned = ev.get("message_owner_stars", 0) > 0
        unknown = ev.get("user_id") is None
        want[mid] = (
            ev.get("content"),
            0 if unknown else ev["user_id"],
            "unknown" if unknown else ev.get("user_name"),
            ev.get("parent_id"),
            edits > 0, edits, stars, stars > 0, False, pinned, None if pinned else 0,
        )
    got = {r.id: tuple(r)[1:] for r in events.posted_documents(frames).collect()}
    assert got == want


def test_message_documents_parse_back(spark, odd_dir):
    current = store.current_messages(tables.message_docs(spark, odd_dir))
    docs = store.message_documents(current)
    stored = {r.id: r.asDict() for r in current.collect()}
    for r in docs.collect():
        doc = json.loads(r.doc)
        assert set(doc) == {
            "id", "content", "owner_user_id", "owner_user_name", "parent_message_id", "edited", "edits",
            "editor_user_id", "editor_user_name", "stars", "starred", "starred_by_you", "pinned", "pins",
            "pinner_user_ids", "pinner_user_names",
        }
        assert all(doc[k] == stored[r.id][k] for k in doc)


def test_crawl_frontier_and_backlog_match_python(spark, sf_medium):
    pages = tables.page_captures(spark, sf_medium)
    links = extract.extract_links(extract.parse_transcript_pages(pages))
    link_rows = [tuple(r) for r in links.collect()]
    page_rows = [(r.url, r.body) for r in pages.select("url", "body").collect()]
    good = {u for u, b in page_rows if b}
    frontier = {dst for _, _, dst in link_rows} - good
    assert {r.url for r in crawl.crawl_frontier(links, pages).collect()} == frontier
    adj = {}
    for src, kind, dst in link_rows:
        if kind in ("next", "pager"):
            adj.setdefault(src, set()).add(dst)
    import re

    seeds = {u for u in good if re.fullmatch(r"https://chat\.example\.net/transcript/[0-9]+", u)}
    hops = {s: 0 for s in seeds}
    q = deque(seeds)
    while q:
        u = q.popleft()
        for v in adj.get(u, ()):
            if v not in hops:
                hops[v] = hops[u] + 1
                q.append(v)
    assert {r.url: r.hops for r in crawl.reachable_pages(links, pages).collect()} == hops
    assert {r.url for r in crawl.crawl_backlog(links, pages).collect()} == set(hops) - good


def test_audit_counts_markers(spark, sf_small):
    pages = tables.page_captures(spark, sf_small)
    parsed = extract.parse_transcript_pages(pages)
    extracted = extract.extract_messages(parsed).groupBy("seq").agg(F.count(F.lit(1)).alias("n"))
    bodies = {r.seq: r.body for r in pages.collect()}
    counts = {r.seq: r.n for r in extracted.collect()}
    accepted = {r.seq for r in extract.accepted(parsed).collect()}
    want = {s for s in accepted if bodies[s].count('id="message') != counts.get(s, 0)}
    assert {r.seq for r in extract.audit_extraction(parsed).collect()} == want
