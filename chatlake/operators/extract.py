"""Page-to-table jobs: captured pages become typed rows on the executors.

Each page kind is parsed once per capture inside an Arrow-batched
``mapInArrow`` task, which returns one row per page with nested arrays;
exploding, filtering and de-duplicating then happen in Spark. Only the
columns a parser needs (url, seq, entity_id, body) enter the Python worker,
and cheap JVM-side tests (URL kind, empty body) run before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlake.functions import pages as page_rules
from chatlake.operators.partitioning import spread
from chatlake.operators.store import latest_by_key
from chatlake.sources.tables import SITE, url_path

# Pages whose parsed rows a task holds at once.
PAGES_AT_ONCE = 16

MESSAGE_ROW = T.StructType(
    [
        T.StructField("pos", T.IntegerType()),
        T.StructField("id", T.LongType()),
        T.StructField("content", T.StringType()),
        T.StructField("owner_user_id", T.LongType()),
        T.StructField("owner_user_name", T.StringType()),
        T.StructField("parent_message_id", T.LongType()),
        T.StructField("edited", T.BooleanType()),
        T.StructField("edits", T.IntegerType()),
        T.StructField("stars", T.IntegerType()),
        T.StructField("starred", T.BooleanType()),
        T.StructField("starred_by_you", T.BooleanType()),
        T.StructField("pinned", T.BooleanType()),
        T.StructField("pins", T.IntegerType()),
        T.StructField("in_transcript", T.BooleanType()),
    ]
)

MONOLOGUE_ROW = T.StructType(
    [
        T.StructField("pos", T.IntegerType()),
        T.StructField("owner_user_id", T.LongType()),
        T.StructField("owner_user_name", T.StringType()),
        T.StructField("first_content", T.StringType()),
    ]
)

LINK_ROW = T.StructType([T.StructField("kind", T.StringType()), T.StructField("href", T.StringType())])

PARSED_TRANSCRIPT = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("markers", T.LongType()),
        T.StructField("error", T.StringType()),
        T.StructField("room_id", T.LongType()),
        T.StructField("room_name", T.StringType()),
        T.StructField("room_ok", T.BooleanType()),
        T.StructField("messages", T.ArrayType(MESSAGE_ROW)),
        T.StructField("monologues", T.ArrayType(MONOLOGUE_ROW)),
        T.StructField("links", T.ArrayType(LINK_ROW)),
    ]
)

PARSED_HISTORY = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("id", T.LongType()),
        T.StructField("room_id", T.LongType()),
        T.StructField("content", T.StringType()),
        T.StructField("content_source", T.StringType()),
        T.StructField("owner_user_id", T.LongType()),
        T.StructField("owner_user_name", T.StringType()),
        T.StructField("stars", T.IntegerType()),
        T.StructField("starred", T.BooleanType()),
        T.StructField("pin_marker", T.BooleanType()),
        T.StructField(
            "revisions",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("label", T.StringType()),
                        T.StructField("user_id", T.LongType()),
                        T.StructField("user_name", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "paragraphs",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("is_pin", T.BooleanType()),
                        T.StructField("user_id", T.LongType()),
                        T.StructField("user_name", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)

PARSED_PROFILE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("is_moderator", T.BooleanType()),
        T.StructField("message_count", T.LongType()),
        T.StructField("room_count", T.LongType()),
        T.StructField("reputation", T.LongType()),
    ]
)

PARSED_ROOM = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("room_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("message_count", T.LongType()),
        T.StructField("user_count", T.LongType()),
        T.StructField("parent_site_name", T.StringType()),
        T.StructField("owner_user_ids", T.ArrayType(T.LongType())),
        T.StructField("owner_user_names", T.ArrayType(T.StringType())),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)


def _or_none(parse_page):
    """``parse_page`` for pages that may be unreadable: None instead of an error."""

    def parse_row(row: dict):
        try:
            return parse_page(row)
        except Exception:  # one page must never end a load
            return None

    return parse_row


def _arrow_mapper(parse_row, out_schema: T.StructType):
    """Wrap a per-page function ``row dict -> row dict | None`` as a mapInArrow task.

    Spark hands over thousands of pages at once. Their parsed rows take many
    times the room of the pages, so only a few pages are held parsed at a time.
    """

    def run(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow_schema = to_arrow_schema(out_schema)
        names = out_schema.names
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                parsed = map(parse_row, batch.slice(start, PAGES_AT_ONCE).to_pylist())
                rows = [{n: out.get(n) for n in names} for out in parsed if out is not None]
                yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return run


def _has_body():
    return F.col("body").isNotNull() & (F.length("body") > 0)


def _path_matches(pattern: str, site: str):
    return url_path(F.col("url"), site).rlike(pattern)


# ---------------------------------------------------------------- transcripts


def _transcript_row(row: dict) -> dict:
    body = row["body"]
    base = {"url": row["url"], "seq": row["seq"], "entity_id": row["entity_id"], "markers": row["markers"]}
    refused = row.get("refused")
    if refused or body is None or body == "":
        return {**base, "error": refused or ("no body" if body is None else "empty body"), "messages": [], "monologues": [], "links": []}
    try:
        parsed = page_rules.parse_transcript(body, landing=bool(row["landing"]))
    except Exception as problem:  # one page must never end a load
        parsed = {"error": f"unreadable markup: {problem!r}"[:500], "messages": [], "monologues": [], "links": []}
    return {**base, **parsed}


def parse_transcript_pages(pages: DataFrame, site: str = SITE, refused: Column | None = None) -> DataFrame:
    """One row per transcript capture with its messages, author blocks, links and room.

    ``error`` is set for captures that cannot be loaded (no body, a message
    with several reply links or star blocks, a non-integer message id).
    ``markers`` counts the literal text ``id="message`` in the body. Captures
    for which ``refused`` holds a text are not read; the text is their ``error``.
    """
    landing = url_path(F.col("url"), site).rlike(r"^/transcript/[0-9]+$")
    return parse_transcripts(pages.where(is_transcript(site)), landing, refused)


def parse_transcripts(pages: DataFrame, landing: Column, refused: Column | None = None) -> DataFrame:
    """As ``parse_transcript_pages``, for pages that are all transcripts whatever their ``url``."""
    markers = F.coalesce(F.regexp_count(F.col("body"), F.lit('id="message')), F.lit(0)).cast("bigint")
    read = [F.col("body")] if refused is None else [F.when(refused.isNull(), F.col("body")).alias("body"), refused.alias("refused")]
    transcripts = pages.select("url", "seq", "entity_id", *read, landing.alias("landing"), markers.alias("markers"))
    return spread(transcripts).mapInArrow(_arrow_mapper(_transcript_row, PARSED_TRANSCRIPT), PARSED_TRANSCRIPT)


def is_transcript(site: str = SITE) -> "F.Column":
    """Whether a capture is of a transcript page, by its URL."""
    return url_path(F.col("url"), site).startswith("/transcript/")


def is_complete() -> "F.Column":
    """Whether a capture's body goes on to the end of the page."""
    return F.coalesce(F.col("body").endswith("</html>"), F.lit(False))


def cut_short() -> "F.Column":
    """Why a capture that is not complete cannot be loaded, NULL for the others."""
    return F.when(~is_complete(), "page is cut short")


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNull())


def split_rejects(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted captures, rejects table of seq, url, error)."""
    rejects = parsed.where(F.col("error").isNotNull()).select("seq", "url", "error")
    return accepted(parsed), rejects


_MESSAGE_COLUMNS = [
    "id",
    "content",
    "owner_user_id",
    "owner_user_name",
    "parent_message_id",
    "edited",
    "edits",
    "stars",
    "starred",
    "starred_by_you",
    "pinned",
    "pins",
]


def extract_messages(parsed: DataFrame) -> DataFrame:
    """One row per message element of every accepted transcript capture."""
    exploded = accepted(parsed).select("url", "seq", F.explode("messages").alias("m"))
    return exploded.select("url", "seq", "m.pos", *[F.col(f"m.{c}").alias(c) for c in _MESSAGE_COLUMNS])


def extract_monologues(parsed: DataFrame) -> DataFrame:
    """One row per author block of every accepted transcript capture."""
    exploded = accepted(parsed).select("url", "seq", F.explode("monologues").alias("b"))
    return exploded.select("url", "seq", "b.pos", "b.owner_user_id", "b.owner_user_name", "b.first_content")


def extract_room_messages(parsed: DataFrame) -> DataFrame:
    """Messages inside #transcript with the page's room; pages with a bad author give none."""
    ok = accepted(parsed).where(F.col("room_ok"))
    exploded = ok.select("seq", "room_id", "room_name", F.explode("messages").alias("m")).where(
        F.col("m.in_transcript")
    )
    return exploded.select(
        "seq",
        "m.id",
        "room_id",
        "room_name",
        "m.owner_user_id",
        "m.owner_user_name",
        "m.parent_message_id",
        "m.stars",
        "m.pinned",
        "m.edited",
        "m.content",
    )


def audit_extraction(parsed: DataFrame) -> DataFrame:
    """Accepted captures whose message-marker count differs from the rows extracted.

    The messages of reported captures are still loaded; this is a report.
    """
    counts = accepted(parsed).select(
        "url", "seq", F.col("markers").alias("expected"), F.size("messages").cast("bigint").alias("extracted")
    )
    return counts.where(F.col("expected") != F.col("extracted"))


def extract_links(parsed: DataFrame, base_url: str = SITE) -> DataFrame:
    """First-day, next-day and pager links of transcript captures as absolute URLs."""
    exploded = parsed.select(F.col("url").alias("src"), F.explode("links").alias("l"))
    return exploded.select(
        "src", F.col("l.kind").alias("kind"), F.concat(F.lit(base_url), F.col("l.href")).alias("dst")
    ).distinct()


def archive_messages(pages: DataFrame, site: str = SITE) -> DataFrame:
    """The message store a backfill of ``pages`` produces.

    Per message id, the row from the accepted capture with the largest seq
    (the last capture wins even if it knows less). Re-running over the same
    captures gives the same rows.
    """
    messages = extract_messages(parse_transcript_pages(pages, site))
    return latest_by_key(messages, "id", ["seq", "pos"], columns=_MESSAGE_COLUMNS).select(*_MESSAGE_COLUMNS)


# ------------------------------------------------------------------ histories


def _history_row(row: dict):
    parsed = page_rules.parse_history(row["body"])
    if parsed is None or parsed["id"] is None or parsed["id"] != row["entity_id"]:
        return None
    return {**parsed, "seq": row["seq"], "captured_at": row["captured_at"]}


def extract_histories(pages: DataFrame, site: str = SITE) -> DataFrame:
    """One row per history capture that shows the message it was requested for."""
    histories = pages.where(_path_matches(r"^/messages/[0-9]+/history$", site) & _has_body()).select(
        "seq", "entity_id", "captured_at", "body"
    )
    return spread(histories).mapInArrow(_arrow_mapper(_or_none(_history_row), PARSED_HISTORY), PARSED_HISTORY)


def latest_histories(histories: DataFrame) -> DataFrame:
    """Per message id, the history capture with the largest seq."""
    return latest_by_key(histories, "id", "seq")


# ------------------------------------------------------------ profiles, rooms


def _profile_row(row: dict):
    parsed = page_rules.parse_profile(row["body"])
    if parsed is None:
        return None
    return {**parsed, "seq": row["seq"], "captured_at": row["captured_at"], "user_id": row["entity_id"]}


def extract_users(pages: DataFrame, site: str = SITE) -> DataFrame:
    """One user row per profile capture that has an h1 (with its capture time)."""
    profiles = pages.where(_path_matches(r"^/users/[0-9]+$", site) & _has_body()).select(
        "seq", "entity_id", "captured_at", "body"
    )
    return spread(profiles).mapInArrow(_arrow_mapper(_or_none(_profile_row), PARSED_PROFILE), PARSED_PROFILE)


def _room_row(require_heading: bool):
    def parse_row(row: dict):
        parsed = page_rules.parse_room_info(row["body"], require_heading)
        if parsed is None:
            return None
        return {**parsed, "seq": row["seq"], "room_id": row["entity_id"]}

    return parse_row


def extract_rooms(pages: DataFrame, site: str = SITE, require_heading: bool = True) -> DataFrame:
    """One room row per room info capture (by default only captures that have an h1)."""
    rooms = pages.where(_path_matches(r"^/rooms/info/[0-9]+$", site) & _has_body()).select(
        "seq", "entity_id", "body"
    )
    return spread(rooms).mapInArrow(_arrow_mapper(_or_none(_room_row(require_heading)), PARSED_ROOM), PARSED_ROOM)


# ------------------------------------------------------ room member lists (JVM)


def extract_pingable_users(pages: DataFrame, site: str = SITE) -> DataFrame:
    """Who can be mentioned in each room, from captured JSON user lists.

    Parsed with ``from_json`` on the JVM; an unparseable body gives no rows.
    """
    lists = pages.where(_path_matches(r"^/rooms/pingable/[0-9]+$", site)).select(
        "seq",
        F.col("entity_id").alias("room_id"),
        F.from_json(F.col("body"), T.ArrayType(T.ArrayType(T.StringType()))).alias("users"),
    )
    exploded = lists.select("seq", "room_id", F.posexplode("users").alias("pos", "u"))
    return exploded.select(
        "seq",
        "room_id",
        F.col("pos").cast("int").alias("pos"),
        F.try_element_at("u", F.lit(1)).try_cast("bigint").alias("user_id"),
        F.try_element_at("u", F.lit(2)).alias("user_name"),
    )


# Script elements as the HTML tokenizer sees them: raw text up to the end tag.
_SCRIPT = r"(?is)<script\b[^>]*>(.*?)</script"
_PRESENT_RUN = r"(?s)(CHAT\.RoomUsers\.initPresent\(\[.*\]\);)"


def extract_present_users(pages: DataFrame, site: str = SITE) -> DataFrame:
    """Who is in each room, from the user list in the fourth script of room pages.

    All on the JVM: take the greedy initPresent run, split into lines, drop
    blank lines and the first and last line, and read id and name per line.
    """
    rooms = pages.where(_path_matches(r"^/rooms/[0-9]+$", site) & _has_body())
    script = F.try_element_at(F.regexp_extract_all(F.col("body"), F.lit(_SCRIPT), 1), F.lit(4))
    run = F.regexp_substr(script, F.lit(_PRESENT_RUN))
    lines = F.filter(F.split(run, r"\r?\n"), lambda line: line.rlike(r"\S"))
    inner = F.slice(lines, 2, F.greatest(F.size(lines) - 2, F.lit(0)))
    exploded = rooms.select("seq", F.col("entity_id").alias("room_id"), F.posexplode(inner).alias("pos", "line"))
    user_id = F.regexp_extract(F.col("line"), r"id: ([0-9]+),", 1)
    # A name ends at the first '"),' or, without one, at the line's last '")': it can hold '")' itself.
    closed, last = r'name: \("(.*?)"\),', r'name: \("(.*)"\)'
    line = F.col("line")
    user_name = F.when(line.rlike(closed), F.regexp_extract(line, closed, 1)).when(line.rlike(last), F.regexp_extract(line, last, 1))
    return exploded.select(
        "seq",
        "room_id",
        F.col("pos").cast("int").alias("pos"),
        F.nullif(user_id, F.lit("")).try_cast("bigint").alias("user_id"),
        user_name.alias("user_name"),
    )
