"""Jobs over the archive of captured pages in a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.operators import extract
from chatlake.sources import tables


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.page_captures(spark, tables_dir)


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.parse_transcript_pages(_pages(spark, tables_dir))


def read_page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every captured page with its body, labelled by page kind."""
    return tables.read_page_archive(spark, tables.table_path(tables_dir, "page_captures"))


def extract_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message of every accepted transcript capture."""
    return extract.extract_messages(_parsed(spark, tables_dir))


def extract_monologues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per author block of every accepted transcript capture."""
    return extract.extract_monologues(_parsed(spark, tables_dir))


def extract_room_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages inside #transcript with the page's room; pages with an unusable author give none."""
    return extract.extract_room_messages(_parsed(spark, tables_dir))


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-day, next-day and pager links of transcript pages as absolute URLs."""
    return extract.extract_links(_parsed(spark, tables_dir))


def extract_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message history pages parsed into current version, revisions and pin paragraphs."""
    return extract.extract_histories(_pages(spark, tables_dir)).drop("captured_at")


def extract_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One user row per profile capture that has a heading."""
    return extract.extract_users(_pages(spark, tables_dir)).drop("captured_at")


def extract_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One room row per room info capture that has a heading."""
    return extract.extract_rooms(_pages(spark, tables_dir))


def extract_pingable_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users that can be mentioned in each room, from captured JSON lists."""
    return extract.extract_pingable_users(_pages(spark, tables_dir))


def extract_present_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users present in each room, from the list embedded in room pages."""
    return extract.extract_present_users(_pages(spark, tables_dir))


def latest_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per captured URL: its newest good capture and its capture count."""
    from chatlake.operators import crawl

    return crawl.latest_captures(_pages(spark, tables_dir))


def top_posters_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 25 posters of the messages a backfill of the captured pages loads."""
    from chatlake.operators import stats

    messages = extract.archive_messages(_pages(spark, tables_dir))
    return stats.top_posters(messages.where(F.col("id").isNotNull()))


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_links(_parsed(spark, tables_dir))


def crawl_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked pages that have no good capture yet: the next pages to fetch."""
    from chatlake.operators import crawl

    return crawl.crawl_frontier(_links(spark, tables_dir), _pages(spark, tables_dir))


def reachable_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages reachable from the landing pages over next and pager links, with hop counts."""
    from chatlake.operators import crawl

    return crawl.reachable_pages(_links(spark, tables_dir), _pages(spark, tables_dir))


def crawl_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transcript pages a crawl from the landing pages reaches that have no good capture yet."""
    from chatlake.operators import crawl

    return crawl.crawl_backlog(_links(spark, tables_dir), _pages(spark, tables_dir))


def day_chain_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each room's transcript days ordered by next-day distance from its landing page."""
    from chatlake.operators import crawl

    return crawl.day_chain_positions(_links(spark, tables_dir), _pages(spark, tables_dir))


def monthly_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 words that set each month's messages apart from the rest of the archive."""
    from chatlake.operators import vocabulary

    return vocabulary.monthly_words(_pages(spark, tables_dir))


def message_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten topics learned from the archive's messages, with their share of each room's."""
    from chatlake.operators import vocabulary

    return vocabulary.message_topics(_pages(spark, tables_dir))
