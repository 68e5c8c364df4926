"""Jobs that complete stored messages and build the user and room dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlake.operators import enrich, events, extract
from chatlake.plans.statistics import current
from chatlake.sources import sinks, storage, tables


def _latest_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.latest_histories(extract.extract_histories(tables.page_captures(spark, tables_dir)))


def edit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edit count, flag and first editor of each message from its newest history page."""
    return enrich.edit_summary(_latest_histories(spark, tables_dir))


def pin_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pin flag, count and pinners of each message from its newest history page."""
    return enrich.pin_summary(_latest_histories(spark, tables_dir))


def merge_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current messages completed field by field from their newest history page."""
    return enrich.merge_history(current(spark, tables_dir), _latest_histories(spark, tables_dir))


def history_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete the store from history pages; write the completed table and the to-capture list.

    Returns the completed table read back, with ``needs_history`` per row.
    """
    merged = enrich.needs_history(enrich.merge_history(current(spark, tables_dir), _latest_histories(spark, tables_dir)))
    out = storage.fresh_dir(spark, "history_completion")
    merged.write.mode("overwrite").parquet(f"{out}/messages")
    done = spark.read.schema(merged.schema).parquet(f"{out}/messages")
    done.where("needs_history").select("id").write.mode("overwrite").parquet(f"{out}/needs_history")
    return done.select(
        "id",
        "content",
        "content_source",
        "room_id",
        "owner_user_id",
        "edited",
        "edits",
        "editor_user_id",
        "stars",
        "pinned",
        "pins",
        "starred_by_you",
        "parent_message_id",
        "needs_history",
    )


def refresh_from_transcript(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored messages updated field by field from their newest transcript capture."""
    parsed = extract.parse_transcript_pages(tables.page_captures(spark, tables_dir))
    messages = extract.extract_messages(parsed)
    fresh = extract.latest_by_key(messages, "id", ["seq", "pos"]).drop("url", "seq", "pos")
    return enrich.refresh_from_transcript(current(spark, tables_dir), fresh)


def latest_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user, each attribute from the observation that supplied it last."""
    profiles = extract.extract_users(tables.page_captures(spark, tables_dir))
    docs = tables.message_docs(spark, tables_dir).select(
        "load_seq", "loaded_at", "owner_user_id", "owner_user_name", "editor_user_id", "editor_user_name"
    )
    return enrich.latest_entities(profiles, docs)


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.user_directory(extract.extract_users(tables.page_captures(spark, tables_dir)))


def _rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per room, its newest non-empty info capture (a capture without h1 gives a NULL name)."""
    rooms = extract.extract_rooms(tables.page_captures(spark, tables_dir), require_heading=False)
    return enrich.room_directory(rooms)


def user_directory_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the users table keyed by user_id and read it back."""
    users = _users(spark, tables_dir)
    path = storage.fresh_dir(spark, "users")
    sinks.upsert_keyed(users, path, key="user_id", batch_id=0)
    return sinks.read_keyed(spark, path, key="user_id", schema=users.schema)


def room_directory_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rooms table keyed by room_id and read it back."""
    rooms = _rooms(spark, tables_dir)
    path = storage.fresh_dir(spark, "rooms")
    sinks.upsert_keyed(rooms, path, key="room_id", batch_id=0)
    return sinks.read_keyed(spark, path, key="room_id", schema=rooms.schema)


def with_users_and_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed message state with owner profile and room attributes."""
    state = events.message_state(tables.activity_frames(spark, tables_dir))
    return enrich.with_users_and_rooms(state, _users(spark, tables_dir), _rooms(spark, tables_dir))


def missing_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages known from complete transcript pages, the feed or replies that the store lacks."""
    stored = current(spark, tables_dir, ["parent_message_id"])
    pages = tables.page_captures(spark, tables_dir).where(extract.is_complete())
    shown = extract.extract_messages(extract.parse_transcript_pages(pages))
    return enrich.missing_messages(stored, shown, events.message_state(tables.activity_frames(spark, tables_dir)))
