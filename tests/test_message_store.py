"""One lasting store for page loads, saved files and feeds. All pages and frames here are made up for the tests."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from chatlake import schemas
from chatlake.operators import conversations, events
from chatlake.plans import live, loads
from chatlake.sources import message_store, tables
from chatlake.streaming import feed

START = datetime(2024, 1, 1)


def page(*messages, end="</html>"):
    blocks = [
        '<div class="monologue"><div class="signature"><div class="username"><a href="/users/5/ann">ann</a></div></div>'
        f'<div class="message" id="message-{number}"><div class="content">{text}</div></div></div>'
        for number, text in messages
    ]
    return f"<html>{''.join(blocks)}{end}"


def captures(spark, rows):
    table = [(seq, f"https://chat.example.net/transcript/1/2024/1/{seq}", 1, time, body) for seq, time, body in rows]
    return spark.createDataFrame(table, schemas.PAGE_CAPTURES)


def frames(spark, rows):
    """Frames of room 1, each with posts given as (message id, content)."""
    table = []
    for seq, time, posts in rows:
        sent = [{"id": seq, "event_type": 1, "time_stamp": 1, "message_id": m, "content": c, "user_id": 5, "user_name": "ann"} for m, c in posts]
        table.append((seq, 1, time, json.dumps({"r1": {"e": sent, "t": seq}})))
    return spark.createDataFrame(table, schemas.ACTIVITY_FRAMES)


def test_saved_pages_in_nested_folders(spark, tmp_path):
    files = {
        "3.html": page((1, "old"), (2, "only here")),
        "a/12.html": page((1, "first"), (1, "last element"), (4, "kept")),
        "a/b/13.html": page((1, "cut short"), end=""),
        "a/b/14.html": page((1, "bad"), ("x", "no number")),
        "a/b/5.html": page((5, 'shows id="message in its text')),
        "a/notes.txt": page((9, "not a page")),
    }
    for name, body in files.items():
        place = tmp_path / "files" / name
        place.parent.mkdir(parents=True, exist_ok=True)
        place.write_text(body)
    store = str(tmp_path / "store")
    for _ in range(2):  # a second load changes nothing
        loads.load_saved_pages(spark, str(tmp_path / "files"), store)
        found = loads.read_saved_pages(spark, store).select("id", "file_number", "content", "owner_user_name", "pins").collect()
        assert sorted(map(tuple, found)) == [
            (1, 12, "last element", "ann", 0), (2, 3, "only here", "ann", 0), (4, 12, "kept", "ann", 0),
            (5, 5, 'shows id="message in its text', "ann", 0),
        ]
        rejects = {r["seq"]: r["error"] for r in spark.read.parquet(f"{store}/rejects").collect()}
        assert set(rejects) == {13, 14} and "cut short" in rejects[13]
        assert [(r["seq"], r["expected"], r["extracted"]) for r in spark.read.parquet(f"{store}/audit").collect()] == [(5, 2, 1)]


def test_saved_pages_are_read_once(spark, tmp_path, monkeypatch):
    """What a load reports and stores comes from the pages parsed before, not from another look at the files."""
    (tmp_path / "1.html").write_text(page((1, "cut short"), end=""))
    (tmp_path / "2.html").write_text(page((2, "whole")))
    plans = []
    keep = lambda rows, *_: plans.append(rows._jdf.queryExecution().executedPlan().toString())
    monkeypatch.setattr(message_store, "write_report", keep)
    monkeypatch.setattr(message_store, "write_messages", keep)
    loads.load_saved_pages(spark, str(tmp_path), "unused")
    assert len(plans) == 3 and not any("FileScan" in plan for plan in plans)


def test_many_small_files_share_tasks(spark, tmp_path, monkeypatch):
    for number in range(320):
        (tmp_path / f"{number}.html").write_text(page((number, "text")))
    tasks = []
    cut = loads.storage.cut_lineage
    monkeypatch.setattr(loads.storage, "cut_lineage", lambda parsed: tasks.append(parsed.rdd.getNumPartitions()) or cut(parsed))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")  # a partition for each file
    try:
        loads.load_saved_pages(spark, str(tmp_path), str(tmp_path / "store"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert tasks == [20]
    assert message_store.read_messages(spark, str(tmp_path / "store")).count() == 320


@pytest.mark.parametrize("seed", [1, 2])
def test_writers_in_any_order_give_the_latest_write(spark, tmp_path, seed):
    rng = random.Random(seed)
    time = lambda: START + timedelta(minutes=rng.randrange(6))
    pages = [(seq, time(), page(*((rng.randrange(12), f"page {seq} {i}") for i in range(4)))) for seq in range(1, 13)]
    sent = [(seq, time(), [(rng.randrange(12), f"frame {seq} {i}") for i in range(3)]) for seq in range(1, 17)]
    writes = {}
    for seq, at, body in pages:
        for pos, part in enumerate(body.split('id="message-')[1:]):
            writes.setdefault(int(part.split('"')[0]), []).append((at, 1, seq, pos, part.split('content">')[1].split("<")[0]))
    for seq, at, posts in sent:
        for pos, (number, text) in enumerate(posts):
            writes.setdefault(number, []).append((at, 0, seq, pos, text))
    expected = {number: (max(rows)[-1], max(rows)[0]) for number, rows in writes.items()}

    store, landing = str(tmp_path / "store"), str(tmp_path / "landing")
    rng.shuffle(sent)
    for part, batch in ((sent[:9], pages[6:]), (sent[7:], pages[:8])):  # both parts hold some rows again
        frames(spark, part).coalesce(1).write.mode("append").parquet(landing)
        feed.start_ingest_posts(spark, landing, store, str(tmp_path / "checkpoint"), feed.posts_by_time()).awaitTermination()
        loads.load_captures(captures(spark, batch), store, f"load-{batch[0][0]}")
    # A stream with a new checkpoint starts again from its first epoch, beside what the other one wrote.
    feed.start_ingest_posts(spark, landing, store, str(tmp_path / "other"), feed.posts_by_time()).awaitTermination()
    assert spark.read.parquet(f"{store}/messages").select("batch").distinct().count() == 5
    found = message_store.read_messages(spark, store).select("id", "content", F.timestamp_micros(F.col("version")[0]).alias("at"))
    assert {r["id"]: (r["content"], r["at"]) for r in found.collect()} == expected


def test_captures_that_cannot_be_dated_or_read_are_rejected(spark, tmp_path):
    pages = captures(spark, [(1, START, page((1, "fine"))), (2, None, page((2, "no time"))), (3, START, None), (4, START, page((4, "cut"), end=""))])
    loads.load_captures(pages.unionByName(pages), str(tmp_path / "store"), "one")
    assert [r["id"] for r in message_store.read_messages(spark, str(tmp_path / "store")).collect()] == [1]
    assert sorted(r["seq"] for r in spark.read.parquet(str(tmp_path / "store/rejects")).collect()) == [2, 3, 4]
    loads.load_months(pages, str(tmp_path / "months"))
    assert [r["id"] for r in loads.read_backfilled(spark, str(tmp_path / "months")).collect()] == [1]
    report = [(r["captures"], r["rejected"], r["stored"]) for r in loads.monthly_report(pages, str(tmp_path / "months")).collect()]
    assert report == [(3, 2, 1)]


def test_months_are_read_by_a_range_of_times(spark, sf_small, monkeypatch):
    plans = []
    monkeypatch.setattr(loads, "backfill", lambda pages, *_, **__: plans.append(pages._jdf.queryExecution().executedPlan().toString()))
    monkeypatch.setattr(loads.sinks, "write_batch", lambda *_: None)
    loads.load_months(tables.page_captures(spark, sf_small), "unused")
    assert plans and all("GreaterThanOrEqual(captured_at" in plan.split("PushedFilters")[1] for plan in plans)


@pytest.mark.parametrize("job", [live.read_activity, live.live_feed_ingest, live.live_state_refresh, live.live_top_posters, live.shared_message_store])
def test_live_jobs_go_on_where_they_stopped(spark, sf_small, tmp_path, job):
    """The job is stopped with half of the feed landed, and resumes in a session of its own."""
    half = F.col("seq") < tables.activity_frames(spark, sf_small).approxQuantile("seq", [0.5], 0.0)[0]
    growing, out = str(tmp_path / "tables"), str(tmp_path / "out")
    for name in ("message_docs", "page_captures"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").limit(50).write.parquet(f"{growing}/{name}.parquet")
    rows = lambda table: sorted(map(repr, table.collect()))
    landed = f"{growing}/activity_frames.parquet"
    tables.activity_frames(spark, sf_small).where(half).coalesce(1).write.parquet(landed)
    first = rows(job(spark, growing, out))
    tables.activity_frames(spark, sf_small).where(~half).coalesce(1).write.mode("append").parquet(landed)
    resumed = rows(job(spark.newSession(), growing, out))
    assert resumed == rows(job(spark, growing)) and resumed != first
    offsets = spark.read.text(f"{out}/checkpoint/sources/0").where("value like '{%'")
    assert offsets.count() == 2  # each file was read once


def test_one_odd_element_never_costs_another(spark, tmp_path):
    """Repeated keys, strings that hold an object, and other odd elements, in batch and as a stream."""
    good = '{"id": 2, "event_type": 1, "time_stamp": 1, "message_id": 8, "content": "{\\"a\\": 1}"}'
    elements = [
        '{"id": 1, "id": 3, "event_type": 1, "time_stamp": 1, "message_id": 7}', good, '"{\\"id\\": 9}"', '" {\\"id\\": 9}"',
        '"\\u007b\\"id\\": 9}"', "null", "{}", "5", '[{"id": 6}]', '{"id": null}', '{"{x": 1}',
    ]
    row = (1, 1, START, f'{{"r1": {{"e": [{", ".join(elements)}], "t": 1}}}}')
    table = spark.createDataFrame([row], schemas.ACTIVITY_FRAMES)
    found = [(r["pos"], r["event_id"]) for r in events.explode_activity(table).orderBy("pos").collect()]
    assert found == [(0, 3), (1, 2), (9, None), (10, None)]
    assert {r["id"]: r["content"] for r in events.message_state(table).collect()} == {7: None, 8: '{"a": 1}'}
    table.write.parquet(str(tmp_path / "in"))
    feed.start_ingest_posts(spark, str(tmp_path / "in"), str(tmp_path / "store"), str(tmp_path / "checkpoint")).awaitTermination()
    assert {r["id"]: r["content"] for r in message_store.read_messages(spark, str(tmp_path / "store")).collect()} == {7: None, 8: '{"a": 1}'}


def test_erased_users_leave_no_trace_and_do_not_come_back(spark, tmp_path):
    blank = dict.fromkeys(schemas.MESSAGE_DOCS.names)

    def docs(*rows):
        made = [blank | {"load_id": 1, "load_seq": n, "id": n, "content": "text", "owner_user_id": 5, "owner_user_name": "eve"} | row for n, row in enumerate(rows, 1)]
        return spark.createDataFrame([tuple(row.values()) for row in made], schemas.MESSAGE_DOCS)

    first = docs({"id": 1, "owner_user_id": 9, "owner_user_name": "secret"}, {"id": 1, "owner_user_id": 9, "owner_user_name": "secret", "content": None},
                 {"editor_user_id": 9, "editor_user_name": "secret"}, {"pinner_user_ids": [9, 5, 9, 6], "pinner_user_names": ["secret", "eve", "secret"]},
                 {"pinner_user_ids": [9], "pinner_user_names": []})
    store = str(tmp_path / "store")
    loads.write_erased_store(first, store, [9])
    loads.load_into_erased_store(docs({"id": 20, "load_id": 2, "load_seq": 90, "owner_user_id": 9, "owner_user_name": "secret"}), store)
    found = {r["id"]: r for r in loads.read_message_store(spark, f"{store}/messages").collect()}
    assert {i: (r["content"], r["owner_user_id"], r["owner_user_name"]) for i, r in found.items()} == {
        1: (None, 0, "unknown"), 20: (None, 0, "unknown"), 3: ("text", 5, "eve"), 4: ("text", 5, "eve"), 5: ("text", 5, "eve")}
    assert found[3]["editor_user_id"] is None and (found[4]["pinner_user_ids"], found[4]["pinner_user_names"]) == ([5, 6], ["eve"])
    assert found[5]["pinner_user_ids"] == [] and found[3]["pinner_user_ids"] is None
    assert "secret" not in repr(spark.read.parquet(f"{store}/messages").collect())


def test_conversations_cross_midnight_and_rooms_without_a_name(spark):
    at = lambda minutes: datetime(2024, 1, 1, 23, 0) + timedelta(minutes=minutes)
    rows = [(1, 5, at(0), 7), (2, 5, at(30), 8), (3, 5, at(60), 7), (4, 5, at(91), None), (5, 5, at(91), 7), (6, None, at(0), None), (7, 5, None, 7), (8, 5, at(5000), 7)]
    state = spark.createDataFrame(rows, "id long, room_id long, posted_at timestamp, owner_user_id long")
    found = sorted(map(tuple, conversations.room_conversations(state).collect()), key=repr)
    assert found == sorted([(5, at(0), at(60), 1, 3, 2), (5, at(91), at(91), 4, 2, 1), (5, at(5000), at(5000), 8, 1, 1), (None, at(0), at(0), 6, 1, 0)], key=repr)
