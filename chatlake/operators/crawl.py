"""Crawl bookkeeping over captured pages: latest captures, frontier, reachability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.operators import graph
from chatlake.sources.tables import SITE, url_path


def good_captures(pages: DataFrame) -> DataFrame:
    """Captures with a usable (non-NULL, non-empty) body."""
    return pages.where(F.col("body").isNotNull() & (F.length("body") > 0))


def latest_captures(pages: DataFrame) -> DataFrame:
    """Per URL: its newest good capture (seq, entity_id, captured_at) and its capture count.

    One aggregate keyed by url; a URL without a good capture keeps NULLs.
    """
    good = F.col("body").isNotNull() & (F.length("body") > 0)
    newest = F.max_by(F.struct("seq", "entity_id", "captured_at"), F.when(good, F.col("seq")))
    agg = pages.groupBy("url").agg(newest.alias("n"), F.count(F.lit(1)).alias("captures"))
    return agg.select("url", "n.seq", "n.entity_id", "n.captured_at", "captures")


def good_urls(pages: DataFrame) -> DataFrame:
    return good_captures(pages).select("url").distinct()


def landing_seeds(pages: DataFrame, site: str = SITE) -> DataFrame:
    """URLs of good captures of a room's landing page (/transcript/<room>)."""
    landing = good_captures(pages).where(url_path(F.col("url"), site).rlike(r"^/transcript/[0-9]+$"))
    return landing.select(F.col("url").alias("seed")).distinct()


def crawl_frontier(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Distinct linked URLs that have no good capture yet."""
    targets = links.select(F.col("dst").alias("url")).distinct()
    return targets.join(good_urls(pages), "url", "left_anti")


def crawl_edges(links: DataFrame, kinds=("next", "pager")) -> DataFrame:
    return links.where(F.col("kind").isin(*kinds)).select("src", "dst").distinct()


def page_day(url: Column) -> Column:
    """The day page that an hour page belongs to; other urls as they are."""
    return F.regexp_replace(url, "/[0-9]+-[0-9]+$", "")


def reachable_pages(links: DataFrame, pages: DataFrame, site: str = SITE) -> DataFrame:
    """URLs a crawl from the landing pages visits over next and pager links, with hops."""
    return graph.hops_by_region(crawl_edges(links), landing_seeds(pages, site), page_day)


def crawl_backlog(links: DataFrame, pages: DataFrame, site: str = SITE) -> DataFrame:
    """Reachable URLs that still have no good capture: the pages to fetch next."""
    reached = reachable_pages(links, pages, site).select("url")
    return reached.join(good_urls(pages), "url", "left_anti")


def day_chain_positions(links: DataFrame, pages: DataFrame, site: str = SITE) -> DataFrame:
    """Each room's transcript days in order: next-link distance from its landing page."""
    positions = graph.chain_positions(crawl_edges(links, ("next",)), landing_seeds(pages, site))
    return positions.select(
        F.col("seed").alias("landing_url"), "url", F.col("position").cast("int").alias("position")
    )
