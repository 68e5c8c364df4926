"""Feed jobs against a brute-force Python fold of the same frames."""

from __future__ import annotations

import json
import os

from chatlake.operators import events
from chatlake.sources import tables

MESSAGE_TYPES = {1, 2, 6, 8, 10, 18, 19, 20}


def python_events(rows):
    out = []
    for seq, room_id, payload in sorted(set(rows)):
        try:
            obj = json.loads(payload)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        entry = obj.get(f"r{room_id}")
        if not isinstance(entry, dict) or not isinstance(entry.get("e"), list):
            continue
        for pos, ev in enumerate(entry["e"]):
            if isinstance(ev, dict) and ev:
                out.append((seq, pos, ev))
    return out


def python_state(evs):
    state = {}
    for seq, pos, ev in evs:
        if ev.get("event_type") not in MESSAGE_TYPES or ev.get("message_id") is None:
            continue
        s = state.setdefault(ev["message_id"], {"zero": False, "room": None, "owner": (None, None, None)})
        s["last"] = ev
        if ev.get("message_stars", 0) == 0:
            s["zero"] = True
        if ev["event_type"] != 19:
            s["room"] = ev.get("room_id")
        if ev["event_type"] == 1:
            s["owner"] = (ev.get("user_id"), ev.get("user_name"), ev.get("time_stamp"))
    out = {}
    for mid, s in state.items():
        last = s["last"]
        pinned = last.get("message_owner_stars", 0) > 0
        out[mid] = (
            last.get("content"),
            last.get("content") is None,
            last.get("message_edits", 0),
            last.get("message_stars", 0),
            False if s["zero"] else None,
            pinned,
            None if pinned else 0,
            last.get("target_user_id"),
            last.get("parent_id"),
            s["room"],
            s["owner"][0],
            s["owner"][1],
            s["owner"][2],
        )
    return out


def test_message_state_matches_python_fold(spark, odd_dir):
    frames = tables.activity_frames(spark, odd_dir)
    rows = [(r.seq, r.room_id, r.payload) for r in frames.select("seq", "room_id", "payload").collect()]
    want = python_state(python_events(rows))
    got = {}
    for r in events.message_state(frames).collect():
        ts = int(r.posted_at.timestamp()) if r.posted_at is not None else None
        got[r.id] = (
            r.content, r.deleted, r.edits, r.stars, r.starred_by_you, r.pinned, r.pins,
            r.target_user_id, r.parent_message_id, r.room_id, r.owner_user_id, r.owner_user_name, ts,
        )
    assert got == want


def test_explode_activity_matches_python(spark, odd_dir):
    frames = tables.activity_frames(spark, odd_dir)
    rows = [(r.seq, r.room_id, r.payload) for r in frames.select("seq", "room_id", "payload").collect()]
    want = sorted((s, p, e.get("id") if isinstance(e.get("id"), int) else None) for s, p, e in python_events(rows))
    got = sorted((r.seq, r.pos, r.event_id) for r in events.explode_activity(frames).collect())
    assert got == want


def test_decode_rules_on_made_up_frames(spark):
    # Made-up frames: a post without user, a presence event without user, unknown type, junk entries.
    payload = json.dumps(
        {
            "r5": {
                "e": [
                    {"id": 1, "event_type": 1, "time_stamp": 10, "message_id": 9},
                    {"id": 2, "event_type": 3, "time_stamp": 10},
                    None,
                    {},
                    {"id": 3, "event_type": 99, "time_stamp": 11, "odd": [1]},
                    {"id": 4, "event_type": 10, "time_stamp": 12},
                ],
                "t": 5,
            },
            "r6": {"e": [{"id": 5, "event_type": 1, "time_stamp": 1, "message_id": 1}]},
        }
    )
    df = spark.createDataFrame([(1, 5, None, payload), (2, 5, None, "{bad"), (3, 5, None, '{"r5": {}}')],
                               "seq bigint, room_id bigint, received_at timestamp, payload string")
    got = [(r.pos, r.event_type, r.type_name, r.message_edits, r.show_parent) for r in events.decode_events(df).orderBy("pos").collect()]
    assert got == [(0, 1, "message_posted", 0, False), (4, 99, "unknown", None, None)]
    cursors = {r.room_id: r.cursor for r in events.room_cursors(df).collect()}
    assert cursors == {5: 5}


def test_room_cursor_is_latest_received_not_largest(spark):
    rows = [
        (1, 5, None, '{"r5": {"e": [], "t": 100}}'),
        (2, 5, None, '{"r5": {"e": [], "t": 50}}'),
        (3, 5, None, '{"r5": {"e": []}}'),
        (4, 6, None, "not json"),
    ]
    df = spark.createDataFrame(rows, "seq bigint, room_id bigint, received_at timestamp, payload string")
    assert {r.room_id: r.cursor for r in events.room_cursors(df).collect()} == {5: 50, 6: None}
