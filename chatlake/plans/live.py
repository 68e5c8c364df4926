"""Streaming jobs run over a folder of tables: the feed or the captured pages are read as a stream.

Each job follows its table to the end of what has landed and returns the table
it keeps. With ``out``, a folder that lasts, the next run goes on where the last
one stopped, also in another session; without it, every run starts anew in a
folder of its own under the shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.plans.loads import load_captures
from chatlake.sources import message_store, sinks, storage, tables
from chatlake.streaming import crawl, feed


def _run(start, spark: SparkSession, tables_dir: str, out: str, table: str = "activity_frames", **options) -> str:
    """Run a stream to the end of ``table``; returns the folder of what it keeps."""
    start(spark, tables.table_path(tables_dir, table), f"{out}/table", f"{out}/checkpoint", **options).awaitTermination()
    return f"{out}/table"


def read_activity(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stream the landed frames into a table keyed by seq, skipping unusable frames."""
    out = out or storage.fresh_dir(spark, "activity")
    return feed.read_activity_table(spark, _run(feed.start_read_activity, spark, tables_dir, out))


def live_feed_ingest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stream the feed into the message store, where each posted message replaces an earlier record of its id.

    What message_docs holds is written to the store first, as one batch that
    every run replaces.
    """
    out = out or storage.fresh_dir(spark, "posted")
    version = F.array(F.lit(0).cast("bigint"), F.col("load_seq"))
    docs = tables.message_docs(spark, tables_dir).withColumn("version", version).withColumn("source", F.lit("load"))
    message_store.write_messages(docs, f"{out}/table", "message_docs")
    stored = message_store.read_messages(spark, _run(feed.start_ingest_posts, spark, tables_dir, out))
    return stored.select(*message_store.FIELDS)


def live_state_refresh(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stream the feed and keep every message's folded state up to date."""
    out = out or storage.fresh_dir(spark, "message_state")
    return feed.read_state(spark, _run(feed.start_state_refresh, spark, tables_dir, out))


def live_top_posters(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stream the feed and keep a running top 25 of posters."""
    out = out or storage.fresh_dir(spark, "live_posters")
    return feed.read_live_board(spark, _run(feed.start_live_posters, spark, tables_dir, out))


def shared_message_store(spark: SparkSession, tables_dir: str, out: str | None = None, load: str = "pages") -> DataFrame:
    """Load captured transcript pages and follow the feed into one store; the latest write of each message counts.

    ``load`` names the batch of pages: a later load under another name adds to
    the store, one under the same name replaces it.
    """
    out = out or storage.fresh_dir(spark, "shared_store")
    load_captures(tables.page_captures(spark, tables_dir), f"{out}/table", load)
    path = _run(feed.start_ingest_posts, spark, tables_dir, out, version=feed.posts_by_time())
    written_at = F.timestamp_micros(F.col("version")[0]).alias("written_at")
    return message_store.read_messages(spark, path).select("id", "source", written_at, *message_store.FIELDS[1:])


def crawl_progress(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Follow new page captures and report the crawl day by day; ``table/waiting`` lists the pages still to be crawled."""
    path = _run(crawl.start_crawl_progress, spark, tables_dir, out or storage.fresh_dir(spark, "crawl"), table="page_captures")
    sinks.write_batch(crawl.waiting_pages(spark, path), f"{path}/waiting", 0)
    return crawl.crawl_progress(spark, path)
