"""Markup-aware jobs over message content: images, plain text, image catalogue.

HTML has to be tokenised to tell an ``<img>`` element from escaped text, so
these steps use Arrow-batched pandas UDFs around the standard library's
HTML parser. A JVM-side test first keeps the parser away from content that
cannot hold an element: only content containing ``<img`` (case-insensitive)
is sent with its text; other rows cross as NULL and cost nothing.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlake.functions import html

# HyperLogLog++ relative standard deviation for the distinct-image estimate.
IMAGE_COUNT_RSD = 0.01


@F.pandas_udf(T.ArrayType(T.StringType()))
def _img_sources(content: pd.Series) -> pd.Series:
    return content.map(lambda c: [] if c is None else html.img_sources(c))


# Spark may copy a deterministic function into the filters that use its result, which would parse everything twice.
_img_sources = _img_sources.asNondeterministic()


@F.pandas_udf(T.StringType())
def _plain_text(content: pd.Series) -> pd.Series:
    return content.map(lambda c: None if c is None else html.plain_text(c))


def img_urls(content) -> "F.Column":
    """Sources of every img element of ``content`` in document order (empty array if none)."""
    maybe_img = F.lower(content).contains("<img")
    parsed = _img_sources(F.when(maybe_img, content))
    return F.coalesce(parsed, F.array().cast("array<string>"))


def message_images(messages: DataFrame) -> DataFrame:
    """Per message, the ``src`` of each img element; NULL element for a missing src."""
    return messages.select("id", img_urls(F.col("content")).alias("img_urls"))


def messages_with_images(messages: DataFrame) -> DataFrame:
    """Only the messages that hold at least one img element."""
    candidates = messages.where(F.lower(F.col("content")).contains("<img"))
    return message_images(candidates).where(F.size("img_urls") > 0)


def catalog_urls(messages: DataFrame) -> DataFrame:
    """Every usable image URL occurrence, protocol-relative ones made absolute."""
    images = messages_with_images(messages)
    urls = images.select(F.explode("img_urls").alias("src")).where(
        F.col("src").isNotNull() & (F.length("src") > 0)
    )
    return urls.select(F.regexp_replace("src", r"^//", "http://").alias("img_url"))


def image_catalog(messages: DataFrame) -> DataFrame:
    """The distinct image URLs across all messages."""
    return catalog_urls(messages).distinct()


def approx_image_count(messages: DataFrame, rsd: float = IMAGE_COUNT_RSD) -> DataFrame:
    """Estimated number of distinct catalogue URLs, without building the catalogue.

    One HyperLogLog++ aggregate: each task keeps a fixed-size sketch, so no
    URL set is shuffled or held anywhere.
    """
    return catalog_urls(messages).agg(
        F.approx_count_distinct("img_url", rsd).cast("double").alias("estimate")
    )


def plain_text(messages: DataFrame) -> DataFrame:
    """Per message, its content without tags and comments, references decoded once."""
    return with_plain_text(messages.select("id", "content"), "content").select("id", "text")


def with_plain_text(df: DataFrame, column: str, out: str = "text") -> DataFrame:
    """``df`` with the plain text of markup ``column`` added as ``out`` (NULL stays NULL).

    Used for message content and room descriptions alike. Only text with a
    tag or a reference is sent to the parser.
    """
    markup = F.when(F.col(column).rlike("[<&]"), F.col(column))
    return df.withColumn(out, F.coalesce(_plain_text(markup), F.col(column)))
