"""Odd pages, messages and feed values never end a job. All markup and frames here are made up for the tests."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from chatlake import schemas
from chatlake.functions.html import img_sources, plain_text
from chatlake.operators import content, events, extract, stats
from chatlake.plans import loads
from chatlake.sources import sinks
from chatlake.streaming import feed

SITE = "https://chat.example.net"
WHEN = datetime(2024, 1, 1)


def message(number, text, stars=""):
    return (
        '<div class="monologue"><div class="signature"><div class="username"><a href="/users/5/ann">ann</a></div></div>'
        f'<div class="message" id="message-{number}"><div class="content">{text}</div>{stars}</div></div>'
    )


def captures(spark, pages):
    rows = [(seq, f"{SITE}/{url}", entity, WHEN, body) for seq, url, entity, body in pages]
    return spark.createDataFrame(rows, schemas.PAGE_CAPTURES)


def test_odd_pages_are_loaded_or_rejected(spark, tmp_path):
    star = '<div class="stars"><span class="times">3000000000</span></div>'
    pages = captures(spark, [
        (1, "transcript/1/2024/1/1", 1, message(10, "a <![x[ b") + message(11, "fine")),
        (2, "transcript/1/2024/1/2", 1, message(12, "many", star)),
        (3, "transcript/1/2024/1/3", 1, message("9" * 5000, "no number")),
        (4, "transcript/1/2024/1/4", 1, "<i>" * 3000 + message(13, "deep")),
    ])
    paths = loads.backfill(pages, str(tmp_path))
    stored = {r["id"]: r["stars"] for r in spark.read.parquet(paths["messages"]).collect()}
    assert stored.items() >= {10: 0, 12: None, 13: 0}.items()
    assert [r["seq"] for r in spark.read.parquet(paths["rejects"]).collect()] == [3]


def test_deeply_nested_history_page(spark):
    source = '<div class="monologue"><b>said:</b><div class="content"><b>x</b>' + "<i>" * 1500 + "source</div></div>"
    first = message(7, "now").replace('<div class="content">', '<a name="7" href="/transcript/1?m=7#7"></a><div class="content">', 1)
    found = extract.extract_histories(captures(spark, [(1, "messages/7/history", 7, first + source)])).collect()
    assert [(r["id"], r["content_source"]) for r in found] == [(7, "source")]


def test_odd_message_content():
    assert img_sources("<![x[ y ]]><img src='a'>") == ["a"]
    assert plain_text("a<![x[ y>b") == "ab"


def test_images_are_parsed_once(spark):
    table = spark.createDataFrame([(1, "<img src='a'>"), (2, "x")], "id long, content string")
    found = content.messages_with_images(table)
    assert [r["img_urls"] for r in found.collect()] == [["a"]]
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_present_users_with_blank_lines_and_brackets(spark):
    lines = ["CHAT.RoomUsers.initPresent([", '{id: 1, name: ("a (\\"b\\") c"), x: ("y")},', "\t", '{id: 2, name: ("d")}', "]);"]
    body = "<script></script>" * 3 + "<script>" + "\n".join(lines) + "</script>"
    found = extract.extract_present_users(captures(spark, [(1, "rooms/4", 4, body)])).collect()
    assert [(r["pos"], r["user_id"], r["user_name"]) for r in found] == [(0, 1, 'a (\\"b\\") c'), (1, 2, "d")]


def test_batches_keep_each_others_rejects_and_newest_captures(spark, tmp_path):
    newer = captures(spark, [(9, "transcript/1/2024/1/1", 1, message(10, "new")), (8, "transcript/1/2024/1/2", 1, None)])
    older = captures(spark, [(3, "transcript/1/2024/1/1", 1, message(10, "old")), (2, "transcript/1/2024/1/2", 1, "")])
    for batch, pages in enumerate((newer, older, older)):
        paths = loads.backfill(pages, str(tmp_path), batch_id=min(batch, 1))
    assert sorted(r["seq"] for r in spark.read.parquet(paths["rejects"]).collect()) == [2, 8]
    schema = spark.read.parquet(paths["messages"]).drop("batch_id").schema
    stored = sinks.read_keyed(spark, paths["messages"], "id", schema, order=["seq", "pos"]).collect()
    assert [r["content"] for r in stored] == ["new"]


def frames(spark, elements, room=1):
    rows = [(i, room, WHEN, json.dumps({f"r{room}": {"e": e, "t": i}})) for i, e in enumerate(elements, 1)]
    return spark.createDataFrame(rows, schemas.ACTIVITY_FRAMES)


def event(number, kind, **more):
    return {"id": number, "event_type": kind, "time_stamp": 1704067200 + number} | more


def test_feed_numbers_that_do_not_fit_are_null(spark):
    odd = [event(1, 3_000_000_000), event(2, 6, message_id=5, message_stars=3_000_000_000), event(3, 1, message_id=6) | {"time_stamp": 10**15}]
    table = frames(spark, [odd])
    found = {r["id"]: r for r in events.decode_events(table).collect()}
    assert (found[1]["event_type"], found[1]["type_name"]) == (None, "unknown")
    assert found[2]["message_stars"] is None and found[3]["time_stamp"] is None
    assert {r["id"]: r["posted_at"] for r in events.message_state(table).collect()} == {5: None, 6: None}


def test_only_objects_are_events(spark):
    found = events.explode_activity(frames(spark, [[json.dumps(event(1, 1)), event(2, 1), None, {}, 5, [event(3, 1)]]])).collect()
    assert [(r["pos"], r["event_id"]) for r in found] == [(1, 2)]


def test_state_survives_a_replay_after_compaction(spark, tmp_path):
    out, compacted = str(tmp_path / "state"), str(tmp_path / "compacted")
    batches = [frames(spark, [[event(i, 1, message_id=i, content="x")]]) for i in (1, 2)]
    write = lambda n, path: sinks.write_batch(events.fold_message_events(events.message_events(batches[n], dedupe=False)), path, n)
    write(0, out)
    write(1, out)
    feed.compact_state(spark, out, compacted)
    write(1, compacted)
    assert sorted(r["id"] for r in feed.read_state(spark, compacted).collect()) == [1, 2]


def test_state_of_a_feed_without_messages(spark, tmp_path):
    folded = events.fold_message_events(events.message_events(frames(spark, [[event(1, 3, user_id=1)]]), dedupe=False))
    sinks.write_batch(folded, str(tmp_path / "state"), 0)
    assert feed.read_state(spark, str(tmp_path / "state")).count() == 0


def test_more_phrases_than_fit_one_expression(spark):
    table = spark.createDataFrame([("b", "p1 p1 p70"), ("a", "P2"), ("c", None), (None, "p1")], "owner_user_name string, content string")
    boards = spark.createDataFrame([(f"b{i}", f"p{i}") for i in range(1, 100)] + [("b1", "p70"), ("x", None), ("x", "")], "board string, phrase string")
    found = {}
    for r in stats.phrase_leaderboards(table, boards).collect():
        found.setdefault(r["board"], []).append((r["rank"], r["author"], r["count"]))
    assert len(found) == 99
    assert found["b1"] == [(1, "b", 3), (2, "a", 0), (3, "c", 0)]
    assert found["b2"] == [(1, "a", 1), (2, "b", 0), (3, "c", 0)]
    assert found["b7"] == [(1, "b", 1), (2, "a", 0), (3, "c", 0)]


def test_room_reports(spark):
    posts = [event(i, 1, message_id=i, room_id=1, user_id=i % 2, user_name="n", content="c", message_stars=i) for i in range(30)]
    state = events.message_state(frames(spark, [posts]))
    assert [tuple(r) for r in events.room_activity(state).collect()] == [(1, date(2024, 1, 1), 30, 2, 435)]
    wall = events.room_star_wall(state).collect()
    assert [(r["rank"], r["id"]) for r in wall] == [(k, 30 - k) for k in range(1, 26)]


def test_room_visits(spark):
    moves = [event(n, kind, user_id=1) for n, kind in ((1, 4), (5, 3), (6, 3), (9, 4), (12, 4), (20, 3))]
    table = frames(spark, [moves[3:], moves[:3]])
    found = events.room_visits(table.union(table)).orderBy("visit").collect()
    assert [(r["visit"], r["entered_at"] is None, r["left_at"] is None, r["seconds"]) for r in found] == [
        (1, True, False, None), (2, False, False, 4), (3, True, False, None), (4, False, True, None)]


def test_added_event_types(spark):
    table = frames(spark, [[event(1, 99), event(2, 99), event(3, 31), event(4, 2, message_id=1)]])
    found = {r["event_type"]: (r["type_name"], r["events"]) for r in events.event_type_report(table, {99: "frozen"}).collect()}
    assert found == {99: ("frozen", 2), 31: ("unknown", 1), 2: ("message_edited", 1)}
    with pytest.raises(ValueError, match="already known"):
        events.event_type_report(table, {2: "mine"})
