"""How far a crawl of the transcripts has come, followed as its captures arrive.

Each batch adds its captures and the links it found to two tables that last.
A page is thus parsed once, when it arrives, and a report reads only days and
addresses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlake import schemas
from chatlake.operators import extract
from chatlake.sources import sinks
from chatlake.sources.tables import SITE
from chatlake.streaming.feed import source_path

CAPTURES = "seq bigint, url string, day date, good boolean"
LINKS = "url string, day date"


def start_crawl_progress(spark: SparkSession, pages_path: str, out: str, checkpoint: str, site: str = SITE) -> StreamingQuery:
    """Record captures and links of transcript pages under ``out``, up to the newest capture that has arrived.

    Captures without a time are left out.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        pages = batch.where(extract.is_transcript(site) & F.col("captured_at").isNotNull())
        captures = pages.select("seq", "url", F.to_date("captured_at").alias("day"), extract.is_complete().alias("good"))
        sinks.write_batch(captures, f"{out}/captures", epoch_id)
        parsed = extract.parse_transcript_pages(pages.where(extract.is_complete()), site)
        links = parsed.select("seq", F.explode("links.href").alias("href")).join(captures.select("seq", "day").distinct(), "seq")
        first = links.groupBy(F.concat(F.lit(site), "href").alias("url")).agg(F.min("day").alias("day"))
        sinks.write_batch(first.where("url is not null"), f"{out}/links", epoch_id)

    pages = spark.readStream.schema(schemas.PAGE_CAPTURES).parquet(source_path(spark, pages_path))
    return pages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _captures(spark: SparkSession, out: str) -> DataFrame:
    """One row per capture, however often it arrived."""
    return spark.read.schema(CAPTURES).parquet(f"{out}/captures").select("seq", "url", "day", "good").distinct()


def crawled_and_linked(spark: SparkSession, out: str) -> DataFrame:
    """Per address, the days of its first good capture (``crawled``) and of the first link to it (``linked``)."""
    crawled = _captures(spark, out).where("good").select("url", F.col("day").alias("crawled"), F.lit(None).cast("date").alias("linked"))
    linked = spark.read.schema(LINKS).parquet(f"{out}/links").select("url", F.lit(None).cast("date").alias("crawled"), F.col("day").alias("linked"))
    return crawled.unionByName(linked).groupBy("url").agg(F.min("crawled").alias("crawled"), F.min("linked").alias("linked"))


def waiting_pages(spark: SparkSession, out: str) -> DataFrame:
    """Linked pages without a good capture, and since when they wait."""
    return crawled_and_linked(spark, out).where("linked is not null and crawled is null").select("url", F.col("linked").alias("since"))


def crawl_progress(spark: SparkSession, out: str) -> DataFrame:
    """Per day of the crawl: its captures and failures, pages crawled and found for the first time, and pages waiting at its end."""
    captures = _captures(spark, out).groupBy("day").agg(F.count("*").alias("captures"), F.count_if(~F.col("good")).alias("failed"))
    # A page waits from the day of its first link until it is crawled, if that is later.
    waits = F.col("linked").isNotNull() & (F.col("crawled").isNull() | (F.col("crawled") > F.col("linked")))
    changes = F.array(
        F.struct(F.col("crawled").alias("day"), F.lit(1).alias("new"), F.lit(0).alias("found"), (-waits.cast("int")).alias("waits")),
        F.struct(F.col("linked").alias("day"), F.lit(0).alias("new"), F.lit(1).alias("found"), waits.cast("int").alias("waits")),
    )
    per_day = crawled_and_linked(spark, out).select(F.inline(changes)).where("day is not null").groupBy("day").agg(
        F.sum("new").alias("new_pages"), F.sum("found").alias("found"), F.sum("waits").alias("waits")
    )
    days = captures.join(per_day, "day", "left").fillna(0)
    waiting = F.sum("waits").over(Window.orderBy("day")).alias("waiting")  # one row per day
    return days.select("day", "captures", "failed", "new_pages", "found", waiting)
