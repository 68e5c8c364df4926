"""Structured Streaming jobs over landed frames of the live event feed.

Frames land as files in a folder (or a glob); each job reads them with a
declared schema and a checkpoint, so a restart resumes after the last
committed micro-batch. Every micro-batch is written by ``foreachBatch`` to
a partition named by its epoch id: a batch replayed after a failure
overwrites its own partition, which makes the sinks exactly-once.

No watermark is used: an edit or star can arrive at any time, so event
state must never be dropped. Instead, each batch writes only the state it
touched, as order-keyed partial results (``max_by`` over the frame order
``(seq, pos)``); readers fold the partitions, and because the fold is
associative and ignores repeats, the result is the same for any split of
the feed into batches, any restart, and repeated or late frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlake import schemas
from chatlake.operators import events, stats
from chatlake.sources import message_store, sinks

# Default trigger of a long-running feed job (the feed is polled every few seconds).
DEFAULT_INTERVAL = "3 seconds"


def source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_frames(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed's frames as an unbounded stream with a declared schema (no inference)."""
    reader = spark.readStream.schema(schemas.ACTIVITY_FRAMES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_path(spark, path))


def usable_frames(frames: DataFrame) -> DataFrame:
    """Frames whose payload is a JSON object with a non-empty entry for the frame's room."""
    entries = events.frame_entries(frames)
    payload_keys = F.json_object_keys(F.col("payload"))
    raw_entry = F.try_element_at(
        F.from_json(F.col("payload"), "map<string,string>"), F.concat(F.lit("r"), F.col("room_id").cast("string"))
    )
    empty_object = F.coalesce(F.size(F.json_object_keys(raw_entry)) == 0, F.lit(False))
    keep = payload_keys.isNotNull() & raw_entry.isNotNull() & ~empty_object
    return entries.where(keep).select("seq", "room_id", "received_at", "payload")


def _start(stream: DataFrame, handler, checkpoint: str, trigger: dict, name: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**trigger).start()


def _trigger(available_now: bool) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": DEFAULT_INTERVAL}


# ------------------------------------------------------------------ frames


def start_read_activity(
    spark: SparkSession, frames_path: str, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Land usable frames into a table keyed by seq (a repeated seq counts once)."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        sinks.upsert_keyed(usable_frames(batch), out, key="seq", batch_id=epoch_id)

    return _start(read_frames(spark, frames_path), handle, checkpoint, _trigger(available_now), None)


def read_activity_table(spark: SparkSession, out: str) -> DataFrame:
    schema = schemas.ACTIVITY_FRAMES
    return sinks.read_keyed(spark, out, key="seq", schema=schema)


# ------------------------------------------------------------ posted messages


def posts_in_order() -> Column:
    """Version of a post in a store where posts replace all else, by their place in the feed."""
    return F.array(F.lit(1).cast("bigint"), F.col("seq"), F.col("pos").cast("bigint"))


def posts_by_time() -> Column:
    """Version of a post in a store of dated writes, where a page captured at the same moment wins."""
    return F.array(F.unix_micros("received_at"), F.lit(0).cast("bigint"), F.col("seq"), F.col("pos").cast("bigint"))


def posted_writes(frames: DataFrame, version: Column) -> DataFrame:
    """Every posted message of ``frames`` as a write to the message store."""
    posted = events.wire_events(frames, dedupe=False).where(
        (F.col("event_type") == events.POSTED) & F.col("message_id").isNotNull()
    )
    received = frames.select("seq", "received_at").distinct()
    return events.posted_rows(posted.join(received, "seq"), version.alias("version"), F.lit("feed").alias("source"))


def start_ingest_posts(
    spark: SparkSession, frames_path: str, store: str, checkpoint: str, version: Column | None = None,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Store each posted message by id in the message store at ``store``; later edits and deletes never reach it.

    Batches are named by the stream's own identity, which lasts as long as its
    checkpoint. A stream with a new checkpoint thus overwrites nothing.
    """
    version = posts_in_order() if version is None else version

    def handle(batch: DataFrame, epoch_id: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        message_store.write_messages(posted_writes(batch, version), store, f"feed-{stream}-{epoch_id}")

    return _start(read_frames(spark, frames_path, max_files_per_trigger), handle, checkpoint, _trigger(available_now), None)


# -------------------------------------------------------------- message state


def start_state_refresh(
    spark: SparkSession, frames_path: str, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Fold each batch's message events into partial state, one partition per batch."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        partial = events.fold_message_events(events.message_events(batch, dedupe=False))
        sinks.write_batch(partial, out, epoch_id)

    return _start(read_frames(spark, frames_path), handle, checkpoint, _trigger(available_now), None)


def read_partials(spark: SparkSession, out: str) -> DataFrame:
    """The partial states of every batch; the schema is declared, as a feed without messages writes no file."""
    nothing = spark.createDataFrame([], schemas.ACTIVITY_FRAMES)
    schema = events.fold_message_events(events.message_events(nothing, dedupe=False)).schema
    return sinks.read_partitioned(spark, out, schema)


def read_state(spark: SparkSession, out: str) -> DataFrame:
    """Current message state: the partial states of every batch folded together."""
    partials = read_partials(spark, out)
    return events.finish_message_state(events.merge_message_state(partials))


# ------------------------------------------------------------ running posters


LIVE_POSTS = "message_id bigint, author string, post_order struct<seq: bigint, pos: int>"


def start_live_posters(
    spark: SparkSession, frames_path: str, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Record (message_id, author, order) of posted messages, one partition per batch."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        ev = events.wire_events(batch, dedupe=False).where(
            (F.col("event_type") == events.POSTED) & F.col("message_id").isNotNull()
        )
        posts = events.latest_posts(ev)
        author = F.when(F.col("user_id").isNull(), F.lit("unknown")).otherwise(F.col("user_name"))
        rows = posts.select("message_id", author.alias("author"), "post_order")
        sinks.upsert_keyed(rows, out, key="message_id", batch_id=epoch_id)

    return _start(read_frames(spark, frames_path), handle, checkpoint, _trigger(available_now), None)


def read_live_board(spark: SparkSession, out: str, k: int = stats.DEFAULT_BOARD_SIZE) -> DataFrame:
    """Top ``k`` posters over every message posted so far, each message counted once."""
    rows = spark.read.schema(LIVE_POSTS).parquet(out)
    latest = rows.groupBy("message_id").agg(F.max_by("author", "post_order").alias("owner_user_name"))
    return stats.top_posters(latest, k)


def compact_state(spark: SparkSession, out: str, compacted: str) -> None:
    """Fold every batch partition of a state table into one partition under ``compacted``.

    The stream can go on writing into ``compacted``, and may write its last
    epoch again; reads then fold one partition plus the batches written
    since, instead of the whole history.
    """
    sinks.write_batch(events.merge_message_state(read_partials(spark, out)), compacted, sinks.COMPACTED_BATCH)
