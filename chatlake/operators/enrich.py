"""Joins that complete and enrich messages: parents, pinners, histories, users, rooms.

Three merge rules are kept apart on purpose: the store replaces whole
records (``store.current_messages``), history and transcript refreshes
merge field by field (``merge_history``, ``refresh_from_transcript``), and
feed events fold into state (``events.message_state``). Unknown (NULL) and
zero stay distinct through every merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.operators.partitioning import join_attributes
from chatlake.operators.store import latest_by_key


def with_parent(messages: DataFrame) -> DataFrame:
    """Each message with the owner and content of the message it replies to.

    Non-replies skip the join entirely (they would otherwise all hash to the
    NULL key); replies are equi-joined on the parent id, and a parent with
    very many replies is split by AQE's skew-join handling.
    """
    replies = messages.where(F.col("parent_message_id").isNotNull())
    roots = messages.where(F.col("parent_message_id").isNull())
    parents = messages.select(
        F.col("id").alias("p_id"),
        F.col("owner_user_id").alias("parent_owner_user_id"),
        F.col("owner_user_name").alias("parent_owner_user_name"),
        F.col("content").alias("parent_content"),
    )
    joined = replies.join(parents, replies.parent_message_id == parents.p_id, "left").select(
        "id", "parent_message_id", "parent_owner_user_id", "parent_owner_user_name", "parent_content"
    )
    alone = roots.select(
        "id",
        "parent_message_id",
        F.lit(None).cast("bigint").alias("parent_owner_user_id"),
        F.lit(None).cast("string").alias("parent_owner_user_name"),
        F.lit(None).cast("string").alias("parent_content"),
    )
    return joined.unionByName(alone)


def resolve_members(df: DataFrame, ids: str = "pinner_user_ids", names: str = "pinner_user_names", key: str = "id") -> DataFrame:
    """One row per position of two parallel id and name lists, stopping at the shorter."""
    both = df.where(F.col(ids).isNotNull() & F.col(names).isNotNull())
    n = F.least(F.size(ids), F.size(names))
    pairs = F.slice(F.arrays_zip(F.col(ids).alias("user_id"), F.col(names).alias("user_name")), 1, n)
    exploded = both.select(key, F.posexplode(pairs).alias("pos", "u"))
    return exploded.select(key, F.col("pos").cast("int").alias("pos"), "u.user_id", "u.user_name")


def _edit_columns() -> list:
    edits = F.filter("revisions", lambda r: r["label"] == F.lit("edited:"))
    first = F.try_element_at(edits, F.lit(1))
    return [
        (F.size(edits) > 0).alias("edited"),
        F.size(edits).cast("int").alias("edits"),
        first["user_id"].alias("editor_user_id"),
        first["user_name"].alias("editor_user_name"),
    ]


def _pin_columns() -> list:
    first_other = F.array_position(F.transform("paragraphs", lambda p: p["is_pin"]), F.lit(False))
    run_length = F.when(first_other == 0, F.size("paragraphs")).otherwise(first_other - 1)
    run = F.slice("paragraphs", 1, F.greatest(run_length, F.lit(0)).cast("int"))
    marked = F.col("pin_marker")
    pins = F.when(marked, F.size(run)).otherwise(F.lit(0)).cast("int")
    return [
        (pins > 0).alias("pinned"),
        pins.alias("pins"),
        F.when(marked, F.transform(run, lambda p: p["user_id"])).otherwise(F.array().cast("array<bigint>")).alias(
            "pinner_user_ids"
        ),
        F.when(marked, F.transform(run, lambda p: p["user_name"])).otherwise(F.array().cast("array<string>")).alias(
            "pinner_user_names"
        ),
    ]


def edit_summary(histories: DataFrame) -> DataFrame:
    """Edit count, flag and first editor from each message's history revisions.

    Array functions only (no shuffle): revisions labelled exactly 'edited:'
    are counted and the first one names the editor.
    """
    return histories.select("id", *_edit_columns())


def pin_summary(histories: DataFrame) -> DataFrame:
    """Pin flag, count and pinners: the leading run of pin paragraphs when marked pinned."""
    return histories.select("id", *_pin_columns())


def history_details(latest: DataFrame) -> DataFrame:
    """Per message id: the history's own fields plus its edit and pin summaries (one projection)."""
    own = ["id", "content", "content_source", "owner_user_id", "room_id", "stars", "starred"]
    return latest.select(*own, *_edit_columns(), *_pin_columns())


def merge_history(messages: DataFrame, latest_histories: DataFrame) -> DataFrame:
    """Complete messages from their newest history page, field by field.

    With a history, content, source, owner, room, stars and the edit and pin
    details come from it; without one the stored values stay. Reply parent
    and starred-by-you always stay from the store. A stored NULL editor is
    kept as NULL rather than filled by ``coalesce``.
    """
    h = history_details(latest_histories)
    h = h.select([F.col(c).alias(f"h_{c}") for c in h.columns])
    joined = messages.join(h, messages.id == h.h_id, "left")
    matched = F.col("h_id").isNotNull()

    def pick(name: str, stored=None):
        fallback = F.col(name) if stored is None else stored
        return F.when(matched, F.col(f"h_{name}")).otherwise(fallback).alias(name)

    null_long = F.lit(None).cast("bigint")
    return joined.select(
        "id",
        pick("content"),
        pick("content_source", F.lit(None).cast("string")),
        pick("owner_user_id"),
        pick("room_id", null_long),
        pick("stars"),
        pick("starred"),
        pick("edited"),
        pick("edits"),
        pick("editor_user_id"),
        pick("pinned"),
        pick("pins"),
        "parent_message_id",
        "starred_by_you",
    )


def needs_history(df: DataFrame) -> DataFrame:
    flag = F.coalesce(F.col("edited") & F.col("edits").isNull(), F.lit(False)) | F.coalesce(
        F.col("pinned") & F.col("pins").isNull(), F.lit(False)
    )
    return df.withColumn("needs_history", flag)


def refresh_from_transcript(known: DataFrame, fresh: DataFrame) -> DataFrame:
    """Apply the newest transcript observation of each message field by field.

    ``fresh`` holds one extracted transcript row per id. Without one, the
    stored message stays. With one, owner, content, parent, stars and flags
    come from it; edit details reset to 0 when not edited, stay when both
    sides say edited, and become unknown (NULL) otherwise; pin details
    follow the same rule with their flag.
    """
    f = fresh.select([F.col(c).alias(f"f_{c}") for c in fresh.columns])
    joined = known.join(f, known.id == f.f_id, "full_outer")
    has_fresh = F.col("f_id").isNotNull()
    stored_edited = F.coalesce(F.col("edited"), F.lit(False))
    stored_pinned = F.coalesce(F.col("pinned"), F.lit(False))

    def take(name):
        return F.when(has_fresh, F.col(f"f_{name}")).otherwise(F.col(name)).alias(name)

    def detail(name, fresh_flag, stored_flag, reset, type_name):
        return (
            F.when(~has_fresh, F.col(name))
            .when(~F.coalesce(F.col(fresh_flag), F.lit(False)), reset)
            .when(stored_flag, F.col(name))
            .otherwise(F.lit(None).cast(type_name))
            .alias(name)
        )

    return joined.select(
        F.coalesce(F.col("id"), F.col("f_id")).alias("id"),
        take("owner_user_id"),
        take("owner_user_name"),
        take("content"),
        take("parent_message_id"),
        take("stars"),
        take("starred"),
        take("starred_by_you"),
        take("edited"),
        detail("edits", "f_edited", stored_edited, F.lit(0), "int"),
        detail("editor_user_id", "f_edited", stored_edited, F.lit(None).cast("bigint"), "bigint"),
        take("pinned"),
        detail("pins", "f_pinned", stored_pinned, F.lit(0), "int"),
        detail("pinner_user_ids", "f_pinned", stored_pinned, F.array().cast("array<bigint>"), "array<bigint>"),
    )


def latest_entities(profiles: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per user: each attribute from the observation that supplied it last.

    Observations are profile captures (name, moderator flag, reputation) at
    their capture time and stored documents (owner and editor names) at
    their load time. A profile wins a tie on time, and the greater name one within a document. One aggregate per user.
    """
    prof = profiles.select(
        "user_id",
        F.col("name"),
        F.col("captured_at").alias("at"),
        F.lit(1).alias("is_profile"),
        F.col("seq").alias("n"),
        "is_moderator",
        "reputation",
    )

    def from_docs(id_col, name_col):
        return docs.where(F.col(name_col).isNotNull()).select(
            F.col(id_col).alias("user_id"),
            F.col(name_col).alias("name"),
            F.col("loaded_at").alias("at"),
            F.lit(0).alias("is_profile"),
            F.col("load_seq").alias("n"),
            F.lit(None).cast("boolean").alias("is_moderator"),
            F.lit(None).cast("bigint").alias("reputation"),
        )

    obs = prof.unionByName(from_docs("owner_user_id", "owner_user_name")).unionByName(
        from_docs("editor_user_id", "editor_user_name")
    )
    obs = obs.where(F.col("user_id").isNotNull() & (F.col("user_id") != 0))
    name_order = F.when(F.col("name").isNotNull(), F.struct("at", "is_profile", "n", "name"))
    profile_order = F.when(F.col("is_profile") == 1, F.col("n"))
    agg = obs.groupBy("user_id").agg(
        F.max_by(F.struct("name", "at"), name_order).alias("named"),
        F.max_by(F.struct("is_moderator", "reputation"), profile_order).alias("profile"),
    )
    return agg.select(
        "user_id",
        F.col("named.name").alias("name"),
        F.col("named.at").alias("name_seen_at"),
        F.col("profile.is_moderator").alias("is_moderator"),
        F.col("profile.reputation").alias("reputation"),
    )


def user_directory(profiles: DataFrame) -> DataFrame:
    """Per user, the newest profile capture that has a name heading."""
    latest = latest_by_key(profiles, "user_id", "seq")
    return latest.select("user_id", "name", "is_moderator", "message_count", "room_count", "reputation")


def room_directory(rooms: DataFrame) -> DataFrame:
    """Per room, the newest usable room info capture."""
    latest = latest_by_key(rooms, "room_id", "seq")
    return latest.select(
        "room_id",
        "name",
        "description",
        "message_count",
        "user_count",
        "parent_site_name",
        "owner_user_ids",
        "owner_user_names",
        "tags",
    )


def with_users_and_rooms(state: DataFrame, users: DataFrame, rooms: DataFrame) -> DataFrame:
    """Message state with owner profile and room attributes (NULL without a match).

    Messages of one busy owner or room, and those without either, are spread
    over many tasks.
    """
    u = users.select(
        F.col("user_id").alias("owner_user_id"), F.col("name").alias("owner_name"), F.col("reputation").alias("owner_reputation")
    )
    r = rooms.select("room_id", F.col("name").alias("room_name"), "parent_site_name")
    keys = state.select("id", "owner_user_id", "room_id")
    joined = join_attributes(join_attributes(keys, u, "owner_user_id", "id"), r, "room_id", "id")
    return joined.select("id", "owner_user_id", "owner_name", "owner_reputation", "room_id", "room_name", "parent_site_name")


def missing_messages(stored: DataFrame, shown: DataFrame, in_feed: DataFrame) -> DataFrame:
    """Messages that pages, the feed or replies mention and the store lacks.

    ``stored`` holds the current messages, ``shown`` the messages found on
    pages (``id``, ``url``, ``seq``) and ``in_feed`` the ids that the feed
    knows. ``page_url`` is the newest page that shows the message, and
    ``replies`` counts the current messages that answer it.
    """
    nothing = {"page": F.lit(None).cast("struct<seq: bigint, url: string>"), "in_feed": F.lit(False), "replies": F.lit(0).cast("bigint")}

    def mention(rows: DataFrame, key: str, **known) -> DataFrame:
        return rows.select(F.col(key).alias("id"), *[value.alias(name) for name, value in (nothing | known).items()])

    mentions = (
        mention(shown, "id", page=F.struct("seq", "url"))
        .unionByName(mention(in_feed, "id", in_feed=F.lit(True)))
        .unionByName(mention(stored, "parent_message_id", replies=F.lit(1).cast("bigint")))
        .where("id is not null")
    )
    known = mentions.groupBy("id").agg(F.max("page").alias("page"), F.max("in_feed").alias("in_feed"), F.sum("replies").alias("replies"))
    return known.join(stored.select("id"), "id", "left_anti").select("id", F.col("page.url").alias("page_url"), "in_feed", "replies")
