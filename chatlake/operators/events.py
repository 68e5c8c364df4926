"""Jobs over frames of a room's live event feed (batch or streaming input).

A frame is ``{"r<room>": {"e": [event, ...], "t": cursor}}`` received for one
watched room. Events are ordered by ``(seq, pos)``: the frame's receive
number, then the position in its ``e`` list. Event ``time_stamp`` is never
used for order. Every step is a built-in JSON or array expression, so the
whole pipeline stays in generated JVM code; the same functions accept a
streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlake import schemas
from chatlake.operators.partitioning import spread

# Event type ids and their names.
EVENT_TYPE_NAMES = {
    1: "message_posted",
    2: "message_edited",
    3: "user_entered",
    4: "user_left",
    5: "room_name_changed",
    6: "message_starred",
    8: "user_mentioned",
    9: "message_flagged",
    10: "message_deleted",
    11: "file_added",
    12: "moderator_flag",
    13: "user_settings_changed",
    14: "global_notification",
    15: "account_level_changed",
    16: "user_notification",
    17: "invitation",
    18: "message_reply",
    19: "message_moved_out",
    20: "message_moved_in",
    21: "time_break",
    22: "feed_ticker",
    29: "user_suspended",
    30: "user_merged",
}

# Types that concern one message (type 9, a flag, is not one of them).
MESSAGE_EVENT_TYPES = (1, 2, 6, 8, 10, 18, 19, 20)
PRESENCE_EVENT_TYPES = (3, 4)
POSTED = 1
MOVED_OUT = 19


def frame_entries(frames: DataFrame) -> DataFrame:
    """Each frame with its watched room's entry parsed: ``e`` (raw elements) and ``t``.

    A payload that is not a JSON object, or has no entry under 'r'+room_id,
    gives a NULL entry (and NULL ``raw_entry``, its text). Keys for other rooms are ignored.
    """
    payload = F.from_json(F.col("payload"), "map<string,string>")
    raw_entry = F.try_element_at(payload, F.concat(F.lit("r"), F.col("room_id").cast("string")))
    return frames.withColumn("raw_entry", raw_entry).withColumn("entry", F.from_json("raw_entry", schemas.FRAME_ENTRY))


# Where a JSON string begins like an object.
OBJECT_IN_STRING = r'"(\s*\{)'


def _objects_only() -> Column:
    """The elements of ``e``, where none but objects have keys.

    Parsed elements do not tell an object from a string that holds one. So
    strings that begin like an object get another first character before they
    are parsed. Each element is judged by itself, whatever the others hold.
    """
    marked = F.from_json(F.regexp_replace("raw_entry", OBJECT_IN_STRING, '"~$1'), schemas.FRAME_ENTRY).getField("e")
    return F.when(F.col("raw_entry").rlike(OBJECT_IN_STRING), marked).otherwise(F.col("entry.e"))


def distinct_frames(frames: DataFrame) -> DataFrame:
    """One row per seq: a repeated seq is an identical copy of the same frame.

    Dropping whole-row duplicates groups on the row itself, which plans as a
    hash aggregate with map-side combining (keeping one column's first value
    per seq would need a sort-based aggregate instead).
    """
    return frames.dropDuplicates()


def explode_activity(frames: DataFrame, dedupe: bool = True, frame_room: bool = False) -> DataFrame:
    """The watched room's events, one row per non-empty object in ``e``.

    Columns: seq, pos (index in ``e`` from 0, counting skipped entries),
    event_id (integer id or NULL) and raw (the element as JSON text); with
    ``frame_room``, also the room that the frame was received for.
    """
    source = distinct_frames(frames.select("seq", "room_id", "payload")) if dedupe else spread(frames)
    entries = frame_entries(source.select("seq", "room_id", "payload"))
    elements = F.arrays_zip(F.col("entry.e").alias("raw"), _objects_only().alias("marked"))
    exploded = entries.select("seq", F.col("room_id").alias("frame_room"), F.posexplode(elements).alias("pos", "element"))
    exploded = exploded.select("seq", "frame_room", "pos", "element.raw", "element.marked")
    objects = exploded.where(F.size(F.json_object_keys("marked")) > 0)
    return objects.select(
        *(["frame_room"] if frame_room else []),
        "seq",
        F.col("pos").cast("int").alias("pos"),
        F.from_json("raw", "id bigint").getField("id").alias("event_id"),
        "raw",
    )


def wire_events(frames: DataFrame, dedupe: bool = True, frame_room: bool = False) -> DataFrame:
    """Events with every wire field parsed (absent or mistyped fields are NULL)."""
    order = [*(["frame_room"] if frame_room else []), "seq", "pos"]
    events = explode_activity(frames, dedupe, frame_room).select(*order, F.from_json("raw", schemas.WIRE_EVENT).alias("ev"))
    return events.select(*order, "ev.*")


# The last second that a timestamp can hold; feed times beyond it are not in seconds.
LAST_SECOND = 253402300799


def _time(seconds: Column) -> Column:
    """The time of an event, NULL for a number that no time in seconds can have."""
    return F.timestamp_seconds(F.when(F.abs(seconds) <= LAST_SECOND, seconds))


def _type_name(event_type: Column) -> Column:
    names = F.create_map(*[x for k, v in EVENT_TYPE_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(names, event_type), F.lit("unknown"))


def decode_events(frames: DataFrame, dedupe: bool = True, frame_room: bool = False) -> DataFrame:
    """Typed, named events with their family's defaults applied.

    Dropped: events without an integer id, event_type or time_stamp; message
    events without message_id; presence events without user_id. Unknown
    types are kept with their common fields. Numbers that do not fit their
    column are NULL.
    """
    ev = wire_events(frames, dedupe, frame_room)
    etype = F.col("event_type")
    is_message = etype.isin(*MESSAGE_EVENT_TYPES)
    keep = (
        F.col("id").isNotNull()
        & etype.isNotNull()
        & F.col("time_stamp").isNotNull()
        & ~(is_message & F.col("message_id").isNull())
        & ~(etype.isin(*PRESENCE_EVENT_TYPES) & F.col("user_id").isNull())
    )

    def counter(name):
        return F.when(is_message, F.coalesce(F.col(name), F.lit(0))).otherwise(F.col(name)).try_cast("int")

    return ev.where(keep).select(
        *(["frame_room"] if frame_room else []),
        "seq",
        "pos",
        "id",
        etype.try_cast("int").alias("event_type"),
        _type_name(etype.try_cast("int")).alias("type_name"),
        _time(F.col("time_stamp")).alias("time_stamp"),
        "room_id",
        "user_id",
        "user_name",
        "message_id",
        "content",
        counter("message_edits").alias("message_edits"),
        counter("message_stars").alias("message_stars"),
        counter("message_owner_stars").alias("message_owner_stars"),
        F.when(is_message, F.coalesce(F.col("show_parent"), F.lit(False))).otherwise(F.col("show_parent")).alias(
            "show_parent"
        ),
        "target_user_id",
        "parent_id",
    )


def filter_events(events: DataFrame, types=MESSAGE_EVENT_TYPES) -> DataFrame:
    """Events of the given types; by default the message family."""
    return events.where(F.col("event_type").isin(*types))


def message_events(frames: DataFrame, dedupe: bool = True) -> DataFrame:
    """Message-family events that name a message, with counters defaulted to 0."""
    ev = wire_events(frames, dedupe)
    return ev.where(F.col("event_type").isin(*MESSAGE_EVENT_TYPES) & F.col("message_id").isNotNull()).select(
        "seq",
        "pos",
        F.col("event_type").try_cast("int").alias("event_type"),
        "message_id",
        "room_id",
        "user_id",
        "user_name",
        "content",
        F.coalesce("message_edits", F.lit(0)).try_cast("int").alias("edits"),
        F.coalesce("message_stars", F.lit(0)).try_cast("int").alias("stars"),
        F.coalesce("message_owner_stars", F.lit(0)).try_cast("int").alias("owner_stars"),
        "target_user_id",
        "parent_id",
        "time_stamp",
    )


# Partial state of one message: every field is a max_by over the event order,
# so partial states from any split of the events merge into the same result.
def fold_message_events(events: DataFrame) -> DataFrame:
    """Per message_id, the order-keyed partial state of its events.

    Repeated events do not change the result, and state folded from separate
    batches can be folded again with ``merge_message_state``.
    """
    order = F.struct("seq", "pos")
    last = F.struct("content", "edits", "stars", "target_user_id", "parent_id", "owner_stars")
    posted = F.struct("user_id", "user_name", "time_stamp")
    return events.groupBy("message_id").agg(
        F.max(order).alias("last_order"),
        F.max_by(last, order).alias("last"),
        F.max(F.when(F.col("event_type") != MOVED_OUT, order)).alias("room_order"),
        F.max_by(F.col("room_id"), F.when(F.col("event_type") != MOVED_OUT, order)).alias("room_id"),
        F.max(F.when(F.col("event_type") == POSTED, order)).alias("posted_order"),
        F.max_by(posted, F.when(F.col("event_type") == POSTED, order)).alias("posted"),
        F.max(F.col("stars") == 0).alias("any_zero_stars"),
    )


def merge_message_state(states: DataFrame) -> DataFrame:
    """Fold several partial states of the same messages into one (associative)."""
    return states.groupBy("message_id").agg(
        F.max("last_order").alias("last_order"),
        F.max_by("last", "last_order").alias("last"),
        F.max("room_order").alias("room_order"),
        F.max_by("room_id", "room_order").alias("room_id"),
        F.max("posted_order").alias("posted_order"),
        F.max_by("posted", "posted_order").alias("posted"),
        F.max("any_zero_stars").alias("any_zero_stars"),
    )


def finish_message_state(state: DataFrame) -> DataFrame:
    """Current message rows from folded state."""
    pinned = F.col("last.owner_stars") > 0
    return state.select(
        F.col("message_id").alias("id"),
        F.col("last.content").alias("content"),
        F.col("last.content").isNull().alias("deleted"),
        F.col("last.edits").alias("edits"),
        F.col("last.stars").alias("stars"),
        F.when(F.col("any_zero_stars"), F.lit(False)).alias("starred_by_you"),
        pinned.alias("pinned"),
        F.when(pinned, F.lit(None)).otherwise(F.lit(0)).cast("int").alias("pins"),
        F.col("last.target_user_id").alias("target_user_id"),
        F.col("last.parent_id").alias("parent_message_id"),
        "room_id",
        F.col("posted.user_id").alias("owner_user_id"),
        F.col("posted.user_name").alias("owner_user_name"),
        _time(F.col("posted.time_stamp")).alias("posted_at"),
    )


def message_state(frames: DataFrame) -> DataFrame:
    """Each message's current state folded from its feed events.

    One aggregate keyed by message_id; order is (seq, pos), never time_stamp.
    Repeated frames change nothing, so frames need no de-duplication here.
    """
    return finish_message_state(fold_message_events(message_events(frames, dedupe=False)))


def room_cursors(frames: DataFrame) -> DataFrame:
    """Per room, the ``t`` of its most recently received frame that has one.

    Not the largest ``t``: a frame received later with a smaller cursor wins.
    """
    entries = frame_entries(spread(frames.select("seq", "room_id", "payload")))
    t = F.col("entry.t")
    return entries.groupBy("room_id").agg(F.max_by(t, F.when(t.isNotNull(), F.col("seq"))).alias("cursor"))


def posted_documents(frames: DataFrame, dedupe: bool = False) -> DataFrame:
    """Stored-message documents for posted events, one per message_id.

    From the posted event with the largest (seq, pos). Later edits and
    deletes are not applied: the document is the message as posted.
    """
    ev = wire_events(frames, dedupe).where((F.col("event_type") == POSTED) & F.col("message_id").isNotNull())
    return posted_rows(latest_posts(ev))


def latest_posts(posted_events: DataFrame) -> DataFrame:
    order = F.struct("seq", "pos")
    fields = ["user_id", "user_name", "content", "parent_id", "message_edits", "message_stars", "message_owner_stars"]
    picked = posted_events.groupBy("message_id").agg(
        F.max(order).alias("post_order"), F.max_by(F.struct(*fields), order).alias("p")
    )
    return picked.select("message_id", "post_order", *[F.col(f"p.{c}").alias(c) for c in fields])


def posted_rows(posts: DataFrame, *kept: Column) -> DataFrame:
    """Message documents as posted, with the columns ``kept`` in front."""
    edits = F.coalesce("message_edits", F.lit(0)).try_cast("int")
    stars = F.coalesce("message_stars", F.lit(0)).try_cast("int")
    pinned = F.coalesce(F.col("message_owner_stars") > 0, F.lit(False))
    unknown = F.col("user_id").isNull()
    return posts.select(
        *kept,
        F.col("message_id").alias("id"),
        "content",
        F.when(unknown, F.lit(0).cast("bigint")).otherwise(F.col("user_id")).alias("owner_user_id"),
        F.when(unknown, F.lit("unknown")).otherwise(F.col("user_name")).alias("owner_user_name"),
        F.col("parent_id").alias("parent_message_id"),
        (edits > 0).alias("edited"),
        edits.alias("edits"),
        stars.alias("stars"),
        (stars > 0).alias("starred"),
        F.lit(False).alias("starred_by_you"),
        pinned.alias("pinned"),
        F.when(pinned, F.lit(None)).otherwise(F.lit(0)).cast("int").alias("pins"),
    )


def live_posters(frames: DataFrame) -> DataFrame:
    """(message_id, author) for posted messages: the name as received, or 'unknown'."""
    ev = wire_events(frames, dedupe=False).where((F.col("event_type") == POSTED) & F.col("message_id").isNotNull())
    author = F.when(F.col("user_id").isNull(), F.lit("unknown")).otherwise(F.col("user_name"))
    return latest_posts(ev).select("message_id", author.alias("author"))


def room_activity(state: DataFrame) -> DataFrame:
    """Messages, distinct posters and stars per room and UTC day of ``message_state`` rows."""
    return state.groupBy("room_id", F.to_date("posted_at").alias("day")).agg(
        F.count("*").alias("messages"),
        F.count_distinct("owner_user_id").alias("posters"),
        F.coalesce(F.sum("stars"), F.lit(0)).cast("bigint").alias("stars"),
    )


def room_star_wall(state: DataFrame, k: int = 25) -> DataFrame:
    """Each room's ``k`` most starred messages that are not deleted, ties by id."""
    starred = state.where(F.col("room_id").isNotNull() & ~F.col("deleted") & (F.col("stars") > 0))
    by_stars = Window.partitionBy("room_id").orderBy(F.desc("stars"), "id")
    ranked = starred.withColumn("rank", F.row_number().over(by_stars)).where(F.col("rank") <= k)
    return ranked.select("room_id", "rank", "id", "stars", "owner_user_name", "content")


def event_type_report(frames: DataFrame, added_types: dict[int, str] | None = None) -> DataFrame:
    """Events per frame room and type, with ``added_types`` naming types that the feed's own list lacks."""
    added = added_types or {}
    known = sorted(set(added) & set(EVENT_TYPE_NAMES))
    if known:
        raise ValueError(f"event types {known} are already known")
    name = F.col("type_name")
    for type_id, type_name in added.items():
        name = F.when(F.col("event_type") == type_id, F.lit(type_name)).otherwise(name)
    events = decode_events(frames, frame_room=True).withColumn("type_name", name)
    return events.groupBy(F.col("frame_room").alias("room_id"), "event_type", "type_name").agg(
        F.count("*").alias("events"), F.min("time_stamp").alias("first_at"), F.max("time_stamp").alias("last_at")
    )


ENTERED, LEFT = PRESENCE_EVENT_TYPES


def room_visits(frames: DataFrame) -> DataFrame:
    """Each user's visits to each room, from enter and leave events in order of their time.

    A visit starts at an entry while the user is away and ends at the next
    leave. A leave while away is a visit without a start; one that nothing
    ends has no end.
    """
    moves = filter_events(decode_events(frames, frame_room=True), PRESENCE_EVENT_TYPES)
    in_order = Window.partitionBy("frame_room", "user_id").orderBy("time_stamp", "id", "seq", "pos")
    away = F.coalesce(F.lag("event_type").over(in_order) == LEFT, F.lit(True))
    numbered = moves.withColumn("starts", away.cast("int")).withColumn("visit", F.sum("starts").over(in_order).cast("int"))
    at = lambda kind: F.min(F.when(F.col("event_type") == kind, F.col("time_stamp")))
    visits = numbered.groupBy(F.col("frame_room").alias("room_id"), "user_id", "visit").agg(
        at(ENTERED).alias("entered_at"), at(LEFT).alias("left_at")
    )
    return visits.withColumn("seconds", F.unix_timestamp("left_at") - F.unix_timestamp("entered_at"))
