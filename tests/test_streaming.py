"""Streaming jobs equal their batch results across file splits, restarts and replays."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from chatlake.operators import events
from chatlake.sources import message_store, tables
from chatlake.streaming import feed


def _land(df, folder, parts):
    """Write ``df`` as ``parts`` files into ``folder``, later seqs in later files."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("seq")))
    for i in range(1, parts + 1):
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_state_refresh_equals_batch_after_restart(spark, sf_small):
    frames = tables.activity_frames(spark, sf_small)
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing, out, ckpt = f"{work}/landing", f"{work}/state", f"{work}/ckpt"
    half = frames.where(F.col("seq") < frames.approxQuantile("seq", [0.5], 0.0)[0])
    rest = frames.subtract(half)
    _land(half, landing, 2)
    feed.start_state_refresh(spark, landing, out, ckpt).awaitTermination()
    _land(rest.unionByName(half.limit(5)), landing, 2)  # new files, with repeated frames
    feed.start_state_refresh(spark, landing, out, ckpt).awaitTermination()
    assert _rows(feed.read_state(spark, out)) == _rows(events.message_state(frames))


def test_ingest_and_board_equal_batch(spark, sf_small):
    frames = tables.activity_frames(spark, sf_small)
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = f"{work}/landing"
    _land(frames, landing, 3)
    feed.start_ingest_posts(spark, landing, f"{work}/posted", f"{work}/c1").awaitTermination()
    posted = message_store.read_messages(spark, f"{work}/posted").select(*message_store.FIELDS)
    assert _rows(posted) == _rows(events.posted_documents(frames))
    feed.start_live_posters(spark, landing, f"{work}/posters", f"{work}/c2").awaitTermination()
    from chatlake.operators import stats

    batch_board = stats.top_posters(events.live_posters(frames).withColumnRenamed("author", "owner_user_name"))
    assert _rows(feed.read_live_board(spark, f"{work}/posters")) == _rows(batch_board)


def test_read_activity_skips_unusable_frames(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    rows = [
        (1, 5, None, '{"r5": {"e": [], "t": 1}}'),
        (1, 5, None, '{"r5": {"e": [], "t": 1}}'),
        (2, 5, None, '{"r5": {}}'),
        (3, 5, None, '{"r6": {"e": []}}'),
        (4, 5, None, "[1]"),
        (5, 5, None, '{"r5": {"t": 3}}'),
    ]
    spark.createDataFrame(rows, "seq bigint, room_id bigint, received_at timestamp, payload string").write.parquet(f"{work}/in")
    feed.start_read_activity(spark, f"{work}/in", f"{work}/out", f"{work}/ckpt").awaitTermination()
    assert sorted(r.seq for r in feed.read_activity_table(spark, f"{work}/out").collect()) == [1, 5]


def test_compacted_state_equals_full_fold(spark, sf_small):
    frames = tables.activity_frames(spark, sf_small)
    work = tempfile.mkdtemp(prefix="stream-test-")
    _land(frames, f"{work}/landing", 3)
    feed.start_state_refresh(spark, f"{work}/landing", f"{work}/state", f"{work}/ckpt").awaitTermination()
    feed.compact_state(spark, f"{work}/state", f"{work}/compacted")
    assert _rows(feed.read_state(spark, f"{work}/compacted")) == _rows(feed.read_state(spark, f"{work}/state"))
