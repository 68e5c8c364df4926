"""Declared schemas of every input and output table.

Inputs are always read with these schemas (never inferred), so that a
missing or retyped column fails fast instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

PAGE_CAPTURES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

ACTIVITY_FRAMES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("room_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# The sixteen fields of a stored message document, in store order.
MESSAGE_FIELDS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("content", T.StringType()),
        T.StructField("owner_user_id", T.LongType()),
        T.StructField("owner_user_name", T.StringType()),
        T.StructField("parent_message_id", T.LongType()),
        T.StructField("edited", T.BooleanType()),
        T.StructField("edits", T.IntegerType()),
        T.StructField("editor_user_id", T.LongType()),
        T.StructField("editor_user_name", T.StringType()),
        T.StructField("stars", T.IntegerType()),
        T.StructField("starred", T.BooleanType()),
        T.StructField("starred_by_you", T.BooleanType()),
        T.StructField("pinned", T.BooleanType()),
        T.StructField("pins", T.IntegerType()),
        T.StructField("pinner_user_ids", T.ArrayType(T.LongType())),
        T.StructField("pinner_user_names", T.ArrayType(T.StringType())),
    ]
)

MESSAGE_FIELD_NAMES = [f.name for f in MESSAGE_FIELDS.fields]

# One row written to the message store: the load it came with, then the document.
MESSAGE_DOCS = T.StructType(
    [
        T.StructField("load_seq", T.LongType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
    + list(MESSAGE_FIELDS.fields)
)

PHRASE_BOARDS = T.StructType(
    [
        T.StructField("board", T.StringType()),
        T.StructField("phrase", T.StringType()),
    ]
)

# One element of the 'e' list of a feed frame, as sent on the wire.
WIRE_EVENT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("event_type", T.LongType()),
        T.StructField("time_stamp", T.LongType()),
        T.StructField("room_id", T.LongType()),
        T.StructField("room_name", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("message_id", T.LongType()),
        T.StructField("content", T.StringType()),
        T.StructField("message_edits", T.LongType()),
        T.StructField("message_stars", T.LongType()),
        T.StructField("message_owner_stars", T.LongType()),
        T.StructField("show_parent", T.BooleanType()),
        T.StructField("target_user_id", T.LongType()),
        T.StructField("parent_id", T.LongType()),
    ]
)

# The room entry of a frame: the event list kept as raw JSON elements, and the cursor.
FRAME_ENTRY = T.StructType(
    [
        T.StructField("e", T.ArrayType(T.StringType())),
        T.StructField("t", T.LongType()),
    ]
)

LEADERBOARD = T.StructType(
    [
        T.StructField("board", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("author", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
