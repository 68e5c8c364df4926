"""Statistics over current messages: posters, phrases, leaderboards, links.

Authors are display names exactly as stored, so namesakes merge and a
renamed user splits; rows without a name are left out. Ties on a board are
broken by author in code-point order (Spark compares strings as UTF-8
bytes, which orders by code point).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.functions.text import first_url, phrase_count

DEFAULT_BOARD_SIZE = 25


def _named(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("owner_user_name").isNotNull()).withColumn(
        "author", F.col("owner_user_name")
    )


def posts_per_author(messages: DataFrame) -> DataFrame:
    """Number of messages per author display name.

    A hash aggregate with partial aggregation: the unknown author, shared by
    every unlinked post, is combined map-side before the shuffle.
    """
    return _named(messages).groupBy("author").agg(F.count(F.lit(1)).alias("count"))


def top_k(counts: DataFrame, k: int = DEFAULT_BOARD_SIZE) -> DataFrame:
    """The ``k`` best (author, count) rows ranked 1..k by count desc, author asc.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each task keeps
    its own k best and only those reach the final merge, so no full sort.
    """
    best = counts.orderBy(F.col("count").desc(), F.col("author").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("author").asc()))
    return best.select(rank.cast("int").alias("rank"), "author", "count")


def top_posters(messages: DataFrame, k: int = DEFAULT_BOARD_SIZE) -> DataFrame:
    """The ``k`` authors with the most messages, ranked from 1."""
    return top_k(posts_per_author(messages), k)


def phrase_counts(messages: DataFrame, phrase: str) -> DataFrame:
    """Per message, occurrences of ``phrase`` in its lower-cased markup."""
    return messages.select("id", phrase_count(F.col("content"), phrase).alias("count"))


def messages_mentioning(messages: DataFrame, phrase: str) -> DataFrame:
    """Messages whose content holds ``phrase`` at least once, with author and count."""
    counted = messages.select(
        "id",
        F.col("owner_user_name").alias("author"),
        phrase_count(F.col("content"), phrase).alias("count"),
    )
    return counted.where(F.col("count") > 0)


def phrase_per_author(messages: DataFrame, phrase: str) -> DataFrame:
    """Total occurrences of ``phrase`` per author; authors with 0 stay in."""
    return (
        _named(messages)
        .select("author", phrase_count(F.col("content"), phrase).alias("n"))
        .groupBy("author")
        .agg(F.sum("n").cast("bigint").alias("count"))
    )


def top_phrase_authors(messages: DataFrame, phrase: str, k: int = DEFAULT_BOARD_SIZE) -> DataFrame:
    """The ``k`` heaviest users of ``phrase``; zero totals compete."""
    return top_k(phrase_per_author(messages, phrase), k)


def board_counts(messages: DataFrame, boards: DataFrame, k: int = DEFAULT_BOARD_SIZE) -> DataFrame:
    """(board, author, count) with every row that can be among a board's ``k`` best.

    Messages meet the settings where they contain a phrase, so only hits are
    counted, in one pass whatever the number of phrases. Of authors with
    total 0, the ``k`` first by name are enough to fill a board.
    """
    settings = boards.where(F.length("phrase") > 0).select("board", "phrase").distinct()
    named = _named(messages).select("author", F.lower("content").alias("text"))
    hits = named.join(settings, F.contains("text", "phrase")).select(
        "board", "author", phrase_count(F.col("text"), F.col("phrase")).alias("count")
    )
    first_names = named.select("author").distinct().orderBy("author").limit(k)
    zeros = settings.select("board").distinct().crossJoin(first_names).withColumn("count", F.lit(0).cast("bigint"))
    return hits.unionByName(zeros).groupBy("board", "author").agg(F.sum("count").alias("count"))


def rank_boards(counts: DataFrame, k: int = DEFAULT_BOARD_SIZE) -> DataFrame:
    """Top ``k`` rows per board, ranked from 1 by count desc then author asc.

    ``row_number() <= k`` over a board window plans a WindowGroupLimit, so
    each task forwards at most k rows per board before the final window.
    """
    window = Window.partitionBy("board").orderBy(F.col("count").desc(), F.col("author").asc())
    ranked = counts.withColumn("rank", F.row_number().over(window).cast("int"))
    return ranked.where(F.col("rank") <= k).select("board", "rank", "author", "count")


def phrase_leaderboards(messages: DataFrame, boards: DataFrame, k: int = DEFAULT_BOARD_SIZE) -> DataFrame:
    """One top-``k`` author board per configured board name, in one pass over messages."""
    return rank_boards(board_counts(messages, boards, k), k)


def first_urls(messages: DataFrame) -> DataFrame:
    """The first web address written in each message (NULL when none)."""
    return messages.select("id", first_url(F.col("content")).alias("url"))


# Authors that the approximate top posters keep count of. The error shrinks with their number.
TRACKED_AUTHORS = 10_000


def approx_top_posters(messages: DataFrame, k: int = DEFAULT_BOARD_SIZE, tracked: int = TRACKED_AUTHORS) -> DataFrame:
    """Approximate top ``k`` posters: Spark's frequent-items sketch, of fixed size in each task.

    With the default ``tracked``, counts are off by far less than 0.5 % of all messages.
    """
    top = _named(messages).agg(F.expr(f"approx_top_k(author, {k}, {tracked})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("author"), "count")
