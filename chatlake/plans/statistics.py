"""Statistics jobs over the message store in a folder of tables.

Each function takes ``(spark, tables_dir)``, reads the store with its
declared schema, takes the current version of every message and returns
the result as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlake.operators import influence, search, stats, store
from chatlake.sources import tables

# The phrase counted by the single-phrase statistics.
DEFAULT_PHRASE = "donut"


def current(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    """Current version of every stored message, narrowed to ``columns`` if given."""
    return store.current_messages(tables.message_docs(spark, tables_dir), columns=columns)


_NAME = ["owner_user_name"]
_TEXT = ["owner_user_name", "content"]


def read_message_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sixteen fields of every current message."""
    return store.current_messages(tables.message_docs(spark, tables_dir), extra=())


def message_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner, content and id of every current message."""
    return store.message_texts(current(spark, tables_dir, ["owner_user_id", "owner_user_name", "content"]))


def message_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current messages as JSON documents with the sixteen stored fields, NULLs kept."""
    return store.message_documents(current(spark, tables_dir))


def messages_needing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current messages that are edited or pinned but lack the details."""
    return store.messages_needing_history(current(spark, tables_dir, ["edited", "edits", "pinned", "pins"]))


def posts_per_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of current messages per author display name."""
    return stats.posts_per_author(current(spark, tables_dir, _NAME))


def top_posters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 authors with the most current messages."""
    return stats.top_posters(current(spark, tables_dir, _NAME))


def phrase_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of the phrase in each current message's lower-cased markup."""
    return stats.phrase_counts(current(spark, tables_dir, ["content"]), DEFAULT_PHRASE)


def messages_mentioning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current messages containing the phrase at least once, with author and count."""
    return stats.messages_mentioning(current(spark, tables_dir, _TEXT), DEFAULT_PHRASE)


def phrase_per_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total phrase occurrences per author display name, zero totals kept."""
    return stats.phrase_per_author(current(spark, tables_dir, _TEXT), DEFAULT_PHRASE)


def top_phrase_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 heaviest users of the phrase among current-message authors."""
    return stats.top_phrase_authors(current(spark, tables_dir, _TEXT), DEFAULT_PHRASE)


def phrase_leaderboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One top-25 author board per configured phrase, in one pass."""
    return stats.phrase_leaderboards(current(spark, tables_dir, _TEXT), tables.phrase_boards(spark, tables_dir))


def first_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first web address written in each current message."""
    return stats.first_urls(current(spark, tables_dir, ["content"]))


def reply_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thread root and depth of every current message."""
    from chatlake.operators import graph

    return graph.reply_threads(current(spark, tables_dir, ["parent_message_id"]))


def message_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image sources of every img element in each current message, in document order."""
    from chatlake.operators import content

    return content.message_images(current(spark, tables_dir, ["content"]))


def messages_with_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current messages holding at least one img element, with their sources."""
    from chatlake.operators import content

    return content.messages_with_images(current(spark, tables_dir, ["content"]))


def image_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct image URLs across all current messages, protocol-relative ones made absolute."""
    from chatlake.operators import content

    return content.image_catalog(current(spark, tables_dir, ["content"]))


def approx_image_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct catalogue image URLs."""
    from chatlake.operators import content

    return content.approx_image_count(current(spark, tables_dir, ["content"]))


def plain_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of each current message with tags removed and references decoded once."""
    from chatlake.operators import content

    return content.plain_text(current(spark, tables_dir, ["content"]))


def approx_top_posters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 25 posters from mergeable heavy-hitter summaries, with bounded count error."""
    return stats.approx_top_posters(current(spark, tables_dir, _NAME))


def with_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current message with the owner and content of the message it replies to."""
    from chatlake.operators import enrich

    return enrich.with_parent(current(spark, tables_dir, ["content", "owner_user_id", "owner_user_name", "parent_message_id"]))


def resolve_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per pinner of each current message, pairing id and name lists."""
    from chatlake.operators import enrich

    return enrich.resolve_members(current(spark, tables_dir, ["pinner_user_ids", "pinner_user_names"]))


def thread_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, depth and participants of every reply thread among current messages."""
    from chatlake.operators import graph

    messages = current(spark, tables_dir, ["owner_user_id", "parent_message_id"])
    return graph.thread_stats(messages, graph.reply_threads(messages))


def message_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most relevant current messages for each phrase of the boards' settings."""
    return search.search_messages(current(spark, tables_dir, ["content"]), tables.phrase_boards(spark, tables_dir))


def reply_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's standing in the reply network of the current messages."""
    return influence.reply_influence(current(spark, tables_dir, ["owner_user_id", "parent_message_id"]))
