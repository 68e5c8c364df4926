"""Field-by-field merge rules on small made-up rows: unknown (NULL) and zero stay distinct."""

from __future__ import annotations

import datetime as dt

from chatlake.operators import enrich

STORED = (
    "id bigint, owner_user_id bigint, owner_user_name string, content string, parent_message_id bigint, "
    "stars int, starred boolean, starred_by_you boolean, edited boolean, edits int, editor_user_id bigint, "
    "pinned boolean, pins int, pinner_user_ids array<bigint>"
)
FRESH = (
    "id bigint, owner_user_id bigint, owner_user_name string, content string, parent_message_id bigint, "
    "stars int, starred boolean, starred_by_you boolean, edited boolean, pinned boolean"
)


def test_refresh_from_transcript_rules(spark):
    stored = spark.createDataFrame(
        [
            (1, 5, "a", "old", None, 1, True, False, True, 3, 9, True, 2, [7, 8]),  # both flags stay true
            (2, 5, "a", "old", None, 0, False, False, True, 3, 9, True, 2, [7]),  # fresh flags false
            (3, 5, "a", "old", None, 0, False, False, False, 0, None, False, 0, []),  # fresh flags turn true
            (4, 5, "a", "keep", 1, 0, False, True, True, None, None, False, 0, []),  # no fresh row
        ],
        STORED,
    )
    fresh = spark.createDataFrame(
        [
            (1, 6, "b", "new", 4, 2, True, True, True, True),
            (2, 6, "b", "new", None, 0, False, False, False, False),
            (3, 6, "b", "new", None, 0, False, False, True, True),
            (5, 6, "b", "only fresh", None, 0, False, False, True, False),
        ],
        FRESH,
    )
    got = {r.id: r for r in enrich.refresh_from_transcript(stored, fresh).collect()}
    assert (got[1].owner_user_name, got[1].content, got[1].edits, got[1].editor_user_id, got[1].pins, got[1].pinner_user_ids) == (
        "b", "new", 3, 9, 2, [7, 8])
    assert (got[2].edits, got[2].editor_user_id, got[2].pins, got[2].pinner_user_ids) == (0, None, 0, [])
    assert (got[3].edits, got[3].editor_user_id, got[3].pins, got[3].pinner_user_ids) == (None, None, None, None)
    assert (got[4].content, got[4].parent_message_id, got[4].edits, got[4].starred_by_you) == ("keep", 1, None, True)
    assert (got[5].content, got[5].edited, got[5].edits, got[5].pins) == ("only fresh", True, None, 0)


def test_latest_entities_prefers_profile_on_ties(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    profiles = spark.createDataFrame(
        [(10, t2, 1, "Prof", True, 50), (9, t1, 1, "Older", False, 10), (11, t1, 11, "P11", False, 5)],
        "seq bigint, captured_at timestamp, user_id bigint, name string, is_moderator boolean, reputation bigint",
    )
    docs = spark.createDataFrame(
        [
            (1, t2, 1, "Doc", None, None),  # same time as the newest profile: the profile wins
            (2, dt.datetime(2024, 1, 3), 11, "Renamed", 13, "Ed"),
            (3, t1, 0, "unknown", None, None),  # user 0 is never a user row
            (4, t1, 12, None, None, None),  # no name: not an observation
        ],
        "load_seq bigint, loaded_at timestamp, owner_user_id bigint, owner_user_name string, editor_user_id bigint, editor_user_name string",
    )
    got = {r.user_id: (r.name, r.name_seen_at, r.is_moderator, r.reputation) for r in enrich.latest_entities(profiles, docs).collect()}
    assert got == {
        1: ("Prof", t2, True, 50),
        11: ("Renamed", dt.datetime(2024, 1, 3), False, 5),
        13: ("Ed", dt.datetime(2024, 1, 3), None, None),
    }


def test_resolve_members_stops_at_shorter_list(spark):
    df = spark.createDataFrame(
        [(1, [7, 8, 9], ["a", "b"]), (2, None, ["x"]), (3, [], [])], "id bigint, pinner_user_ids array<bigint>, pinner_user_names array<string>"
    )
    got = [tuple(r) for r in enrich.resolve_members(df).orderBy("id", "pos").collect()]
    assert got == [(1, 0, 7, "a"), (1, 1, 8, "b")]


def test_with_users_and_rooms_left_joins(spark):
    state = spark.createDataFrame([(1, 10, 5), (2, 11, None), (3, None, 6)], "id bigint, owner_user_id bigint, room_id bigint")
    users = spark.createDataFrame([(10, "Ann", 7)], "user_id bigint, name string, reputation bigint")
    rooms = spark.createDataFrame([(5, "Lobby", "Site")], "room_id bigint, name string, parent_site_name string")
    got = sorted(tuple(r) for r in enrich.with_users_and_rooms(state, users, rooms).collect())
    assert got == [
        (1, 10, "Ann", 7, 5, "Lobby", "Site"),
        (2, 11, None, None, None, None, None),
        (3, None, None, None, 6, None, None),
    ]


def test_merge_history_keeps_store_parent_and_flags(spark):
    from chatlake.operators import extract

    messages = spark.createDataFrame(
        [(1, "stored", 5, None, 3, True, True, None, None, False, 0, 9, True), (2, "kept", 6, None, 0, False, True, 2, 4, True, None, None, False)],
        "id bigint, content string, owner_user_id bigint, room_id bigint, stars int, starred boolean, edited boolean, "
        "edits int, editor_user_id bigint, pinned boolean, pins int, parent_message_id bigint, starred_by_you boolean",
    )
    history = {
        "seq": 1, "captured_at": None, "id": 1, "room_id": 3, "content": "hist", "content_source": "src",
        "owner_user_id": 8, "owner_user_name": "h", "stars": 0, "starred": False, "pin_marker": False,
        "revisions": [{"label": "said:", "user_id": 8, "user_name": "h"}], "paragraphs": [],
    }
    latest = spark.createDataFrame([history], extract.PARSED_HISTORY)
    got = {r.id: r.asDict() for r in enrich.merge_history(messages, latest).collect()}
    assert got[1] == {
        "id": 1, "content": "hist", "content_source": "src", "owner_user_id": 8, "room_id": 3, "stars": 0,
        "starred": False, "edited": False, "edits": 0, "editor_user_id": None, "pinned": False, "pins": 0,
        "parent_message_id": 9, "starred_by_you": True,
    }
    assert (got[2]["content"], got[2]["content_source"], got[2]["room_id"], got[2]["edits"], got[2]["pins"]) == ("kept", None, None, 2, None)
