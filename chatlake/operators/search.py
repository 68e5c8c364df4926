"""Full-text search over message texts, ranked by how telling the matching words are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.operators.content import with_plain_text
from chatlake.sources.storage import cut_lineage

WORD = r"[\p{L}\p{M}\p{Nd}]+"
RESULTS = 10
# BM25: how fast repeats of a word stop to count, and how much long messages are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words_of(text) -> "F.Column":
    """Runs of letters, marks and digits in lower-cased ``text``."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def search_messages(messages: DataFrame, phrases: DataFrame, k: int = RESULTS) -> DataFrame:
    """The ``k`` most relevant messages for each distinct ``phrase``, by BM25.

    ``messages`` has ``id`` and ``content`` (markup). Only words that some
    phrase asks for are shuffled. Phrases without words, and phrases whose
    words no message has, give no rows.
    """
    texts = with_plain_text(messages.select("id", "content"), "content").select("id", words_of(F.col("text")).alias("words"))
    # Texts are parsed once, for the averages as well as for the matches.
    texts = cut_lineage(texts.where(F.size("words") > 0))
    total, mean = texts.agg(F.count("*"), F.avg(F.size("words"))).first()
    asked = phrases.select("phrase").where("phrase is not null").distinct()
    asked = asked.select("phrase", F.explode(F.array_distinct(words_of(F.col("phrase")))).alias("word"))

    found = texts.select("id", F.size("words").alias("length"), F.explode("words").alias("word"))
    found = found.join(asked.select("word").distinct(), "word", "left_semi").groupBy("word", "id").agg(
        F.first("length").alias("length"), F.count("*").alias("times")
    )
    holders = found.groupBy("word").agg(F.count("*").alias("holders"))
    rarity = F.log(1 + (F.lit(total) - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean))
    weight = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + damping)
    scores = (
        found.join(asked.join(holders, "word"), "word")
        .groupBy("phrase", "id").agg(F.round(F.sum(weight), 6).alias("score"))
    )
    best = F.row_number().over(Window.partitionBy("phrase").orderBy(F.desc("score"), "id"))
    return scores.withColumn("rank", best).where(F.col("rank") <= k).select("phrase", "rank", "id", "score")
