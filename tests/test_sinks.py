"""Keyed writers: replays change nothing, boards are replaced whole."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from chatlake.operators import store
from chatlake.plans import loads
from chatlake.sources import tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_message_store_replay_is_idempotent(spark, odd_dir):
    docs = tables.message_docs(spark, odd_dir)
    path = tempfile.mkdtemp(prefix="store-test-") + "/store"
    loads.write_message_store(docs, path)
    first = _rows(loads.read_message_store(spark, path))
    one_load = docs.select("load_id").distinct().orderBy("load_id").limit(1)
    loads.write_message_store(docs.join(one_load, "load_id"), path)
    assert _rows(loads.read_message_store(spark, path)) == first
    expected = store.current_messages(docs).select(*loads.STORE_COLUMNS)
    assert first == _rows(expected)


def test_publish_board_replaces_stale_ranks(spark):
    path = tempfile.mkdtemp(prefix="board-test-") + "/boards"
    long_board = spark.createDataFrame([("a", 5, 1, "b1"), ("b", 4, 2, "b1"), ("c", 3, 3, "b1"), ("z", 9, 1, "b2")],
                                       "author string, count bigint, rank int, board string")
    loads.publish_board(long_board, path)
    loads.publish_board(long_board.where((F.col("board") == "b1") & (F.col("rank") == 1)), path)
    got = sorted((r.board, r.rank, r.author) for r in loads.read_leaderboards(spark, path).collect())
    assert got == [("b1", 1, "a"), ("b2", 1, "z")]


def test_page_archive_replay_adds_nothing(spark, sf_small):
    pages = tables.page_captures(spark, sf_small)
    path = tempfile.mkdtemp(prefix="archive-test-") + "/archive"
    loads.write_page_archive_batch(pages, path, batch_id=1)
    loads.write_page_archive_batch(pages, path, batch_id=1)
    loads.write_page_archive_batch(pages.limit(3), path, batch_id=2)
    back = loads.read_archive(spark, path)
    assert back.count() == pages.count()
    assert _rows(back) == _rows(pages.select(*loads.ARCHIVE_COLUMNS))


def test_compaction_keeps_the_current_view(spark, odd_dir):
    docs = tables.message_docs(spark, odd_dir)
    root = tempfile.mkdtemp(prefix="compact-test-")
    loads.write_message_store(docs, f"{root}/store")
    before = _rows(loads.read_message_store(spark, f"{root}/store"))
    from pyspark.sql import types as T

    from chatlake import schemas
    from chatlake.sources import sinks

    schema = T.StructType([f for f in schemas.MESSAGE_DOCS.fields if f.name in loads.STORE_COLUMNS])
    sinks.compact_keyed(spark, f"{root}/store", f"{root}/compacted", key="id", schema=schema, order="load_seq")
    assert _rows(loads.read_message_store(spark, f"{root}/compacted")) == before
    assert len({r.batch_id for r in spark.read.parquet(f"{root}/compacted").select("batch_id").distinct().collect()}) == 1
