"""Tables made from small pages with hand-written expected rows. All pages here are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from chatlake import schemas
from chatlake.functions import pages as page_rules
from chatlake.operators import enrich, extract
from chatlake.plans import live, loads
from chatlake.sources import tables

SITE = "https://chat.example.net"


def captures(spark, rows):
    table = [(seq, f"{SITE}{path}", entity, datetime(2024, 1, 1), body) for seq, path, entity, body in rows]
    return spark.createDataFrame(table, schemas.PAGE_CAPTURES)


def block(user, *messages):
    inner = "".join(f'<div class="message" id="message-{n}"><div class="content"> {text} </div>{more}</div>' for n, text, more in messages)
    return f'<div class="monologue"><div class="signature"><div class="username">{user}</div></div>{inner}</div>'


ANN, BO = '<a href="/users/5/ann">Ann </a>', '<a href="/users/6/bo">B&amp;o</a>'
PARENT = '<a class="reply-info" href="/transcript/1?m=10#10"></a>'
PINNED = '<span class="stars owner-star"><span class="times">3</span></span>'


def transcript(*blocks, outside=""):
    names = '<span class="room-name"><a href="/rooms/1/old">Old</a></span><span class="room-name"><a href="/rooms/4/den">The Den</a></span>'
    return f'<html><div id="main">{names}<div id="transcript">{"".join(blocks)}</div>{outside}</div></html>'


def test_author_blocks_and_room_messages(spark):
    good = transcript(block(ANN, (10, "<b>hi</b>", ""), (11, "more", PARENT)), block(BO, (12, "pinned", PINNED)), outside=block(ANN, (13, "outside", "")))
    nobody = transcript(block("", (20, "who?", "")), block(ANN, (21, "me", "")))
    parsed = extract.parse_transcript_pages(captures(spark, [(1, "/transcript/4/2024/1/1", 4, good), (2, "/transcript/4/2024/1/2", 4, nobody), (3, "/users/5", 5, good)]))
    blocks = extract.extract_monologues(parsed).orderBy("seq", "pos").select("seq", "owner_user_id", "owner_user_name", "first_content")
    assert [tuple(r) for r in blocks.collect()] == [
        (1, 5, "Ann ", "<b>hi</b>"), (1, 6, "B&o", "pinned"), (1, 5, "Ann ", "outside"), (2, None, None, "who?"), (2, 5, "Ann ", "me")]
    messages = extract.extract_room_messages(parsed).orderBy("id").select(
        "id", "room_id", "room_name", "owner_user_id", "parent_message_id", "stars", "pinned", "edited", "content")
    assert [tuple(r) for r in messages.collect()] == [
        (10, 4, "The Den", 5, None, 0, False, False, "<b>hi</b>"), (11, 4, "The Den", 5, 10, 0, False, False, "more"),
        (12, 4, "The Den", 6, None, 3, True, False, "pinned")]


def test_users_and_rooms(spark):
    profile = ('<h1>Zo&euml;</h1><h1>other</h1><div class="user-status">mod ♦</div><div class="user-message-count-xxl">12</div>'
               '<div class="user-room-count-xxl">3</div><span class="reputation-score" title="4500">4.5k</span>')
    room = ('<div class="roomcard-xxl"><h1>Den</h1><p> all <i>welcome</i> </p><p>x</p><img title="Site"><img title="Other"><a class="tag">a</a><a class="tag">b</a></div>'
            '<div class="room-message-count-xxl">90</div><div class="room-user-count-xxl">8</div>'
            f'<div id="room-ownercards"><div class="usercard">{ANN}{BO}</div><div class="usercard">{BO}</div></div>')
    pages = captures(spark, [
        (1, "/users/5", 5, profile), (2, "/users/6", 6, "<h1>Bo</h1>"), (3, "/users/7", 7, "<p>gone</p>"), (4, "/users/8", 8, None), (5, "/users/x", 9, profile),
        (6, "/rooms/info/4", 4, room), (7, "/rooms/info/5", 5, "<h1>Bare</h1>"), (8, "/rooms/info/6", 6, ""), (9, "/rooms/6", 6, room)])
    users = extract.extract_users(pages).orderBy("seq").select("seq", "user_id", "name", "is_moderator", "message_count", "room_count", "reputation")
    assert [tuple(r) for r in users.collect()] == [(1, 5, "Zoë", True, 12, 3, 4500), (2, 6, "Bo", False, None, None, -1)]
    columns = ["seq", "room_id", "name", "description", "message_count", "user_count", "parent_site_name", "owner_user_ids", "owner_user_names", "tags"]
    assert [tuple(r) for r in extract.extract_rooms(pages).orderBy("seq").select(*columns).collect()] == [
        (6, 4, "Den", "all <i>welcome</i>", 90, 8, "Site", [5, 6], ["Ann ", "B&o"], ["a", "b"]), (7, 5, "Bare", None, None, None, None, [], [], [])]


def test_image_results_are_written_once(spark, tmp_path):
    blank = dict.fromkeys(schemas.MESSAGE_DOCS.names)
    texts = ["<img src='//a/1.png'> <img src='http://b/2.png'>", "<img src='http://a/1.png'>", "no image", None]
    rows = [tuple((blank | {"id": i, "load_seq": i, "load_id": 1, "content": text}).values()) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, schemas.MESSAGE_DOCS).write.parquet(str(tmp_path / "message_docs.parquet"))
    found = loads.write_results(spark, str(tmp_path))
    assert sorted(r["img_url"] for r in found.collect()) == ["http://a/1.png", "http://b/2.png"]


def test_one_busy_owner_is_spread_over_tasks(spark):
    state = spark.range(20_000).select("id", F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id")).cast("long").alias("owner_user_id"), F.lit(None).cast("long").alias("room_id"))
    users = spark.range(0, 20_000, 7).select(F.col("id").alias("user_id"), F.lit("x").alias("name"), F.lit(1).alias("reputation"))
    rooms = spark.createDataFrame([(1, "r", "s")], "room_id long, name string, parent_site_name string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = enrich.with_users_and_rooms(state, users, rooms)
        per_task = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        named = joined.where("owner_name is not null").count()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert sum(per_task) == 20_000 and max(per_task) < 2_500
    assert named == sum(1 for i in range(20_000) if i % 3 == 0 or (i % 3 == 1 and i % 7 == 0))


def plain_progress(rows):
    """Progress of a crawl from (url, day, body) of each capture."""
    crawled, linked = {}, {}
    for url, day, body in rows:
        if (body or "").endswith("</html>"):
            crawled[url] = min(day, crawled.get(url, day))
            landing = url.removeprefix(f"{SITE}/transcript/").isdigit()
            for link in page_rules.parse_transcript(body, landing=landing)["links"]:
                target = SITE + link["href"]
                linked[target] = min(day, linked.get(target, day))
    out = []
    for day in sorted({day for _, day, _ in rows}):
        bodies = [body or "" for _, d, body in rows if d == day]
        waiting = sum(1 for url, since in linked.items() if since <= day < crawled.get(url, date.max))
        out.append((day, len(bodies), sum(not b.endswith("</html>") for b in bodies), sum(d == day for d in crawled.values()), sum(d == day for d in linked.values()), waiting))
    return out, {url for url in linked if url not in crawled}


def test_crawl_progress_resumes_and_matches_a_plain_count(spark, sf_small, tmp_path):
    pages = tables.page_captures(spark, sf_small)
    rows = [(r["url"], r["captured_at"].date(), r["body"]) for r in pages.collect() if r["url"].startswith(f"{SITE}/transcript/")]
    expected, waiting = plain_progress(rows)
    landed, out = str(tmp_path / "page_captures.parquet"), str(tmp_path / "out")
    for third in (2, 0, 1, 1):  # captures arrive out of order, and some twice
        pages.where(F.col("seq") % 3 == third).coalesce(1).write.mode("append").parquet(landed)
        found = live.crawl_progress(spark.newSession(), str(tmp_path), out)
    assert sorted(map(tuple, found.collect())) == expected
    assert {r["url"] for r in spark.read.parquet(f"{out}/table/waiting").collect()} == waiting
