"""What the archive's messages are about: telling words of each month, and learned topics."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.operators import extract
from chatlake.operators.content import with_plain_text
from chatlake.operators.search import words_of
from chatlake.operators.store import latest_by_key
from chatlake.sources.storage import cut_lineage
from chatlake.sources.tables import SITE, url_path

WORDS_PER_MONTH = 25
TOPICS = 10
WORDS_PER_TOPIC = 10
# Most frequent words that topics are learned from; bounds the model, which every task holds.
VOCABULARY = 20_000
# A word that a larger share of all messages hold tells no topics apart.
COMMON_SHARE = 0.1

TOPIC_SHARES = "room_id long, topic int, share double, messages long, words array<string>"


def message_words(pages: DataFrame, site: str = SITE) -> DataFrame:
    """``id``, ``url`` and distinct ``words`` of every message with words on complete transcript pages.

    Of a message that several captures show, the one with the largest seq counts.
    """
    parsed = extract.parse_transcript_pages(pages.where(extract.is_complete()), site)
    latest = latest_by_key(extract.extract_messages(parsed), "id", ["seq", "pos"], columns=["url", "content"])
    words = F.array_distinct(words_of(F.col("text"))).alias("words")
    return with_plain_text(latest, "content").select("id", "url", words).where(F.size("words") > 0)


def monthly_words(pages: DataFrame, k: int = WORDS_PER_MONTH, site: str = SITE) -> DataFrame:
    """The ``k`` words that set each month's messages apart from the rest of the archive.

    The month is that of the day in the page's URL; pages without one, such as
    landing pages, are left out. A word scores the number of the month's
    messages that hold it, times the logarithm of how much more often than in
    the whole archive that is. Returns ``month`` (its first day), ``rank``,
    ``word``, ``messages`` and ``score``; words no more frequent than elsewhere
    are never listed.
    """
    day = lambda url: F.try_to_date(F.regexp_extract(url_path(url, site), r"^/transcript/[0-9]+/([0-9]+/[0-9]+/[0-9]+)(/|$)", 1), "y/M/d")
    texts = message_words(pages.where(day(F.col("url")).isNotNull()), site)
    # Each message also counts once under no word, which gives the messages of a month.
    marked = texts.select(F.trunc(day(F.col("url")), "month").alias("month"), F.explode(F.array_append("words", F.lit(None))).alias("word"))
    counts = cut_lineage(marked.groupBy("month", "word").agg(F.count("*").alias("messages")))
    months = counts.where("word is null").select("month", F.col("messages").alias("in_month"))
    total = months.agg(F.sum("in_month")).first()[0] or 0
    words = counts.where("word is not null")
    everywhere = words.groupBy("word").agg(F.sum("messages").alias("in_archive"))
    lift = F.col("messages") * F.lit(float(total)) / (F.col("in_month") * F.col("in_archive"))
    scored = words.join(everywhere, "word").join(months, "month").withColumn("score", F.round(F.col("messages") * F.log(lift), 6))
    order = Window.partitionBy("month").orderBy(F.desc("score"), "word")
    ranked = scored.where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("month", "rank", "word", "messages", "score")


def message_topics(
    pages: DataFrame, topics: int = TOPICS, words: int = WORDS_PER_TOPIC, common_share: float = COMMON_SHARE, site: str = SITE
) -> DataFrame:
    """Topics learned from the archive's messages, and their share of each room's messages.

    Latent Dirichlet allocation learns which words go together in messages and
    splits every message over the topics. Returns a row per room and topic:
    ``room_id``, ``topic``, ``share`` (of the room's messages; a room's shares
    sum to 1), ``messages`` (of the room) and ``words``, the topic's most likely
    ones. Words that only one message or more than ``common_share`` of all
    messages hold are ignored, and so are messages without any other. If no
    word is left, the result is empty.
    """
    room = F.regexp_extract(url_path(F.col("url"), site), "^/transcript/([0-9]+)", 1).try_cast("long")
    texts = cut_lineage(message_words(pages, site).select(room.alias("room_id"), "words"))
    most = texts.count() * common_share
    held = texts.select(F.explode("words").alias("word")).groupBy("word").count()
    telling = held.where((F.col("count") > 1) & (F.col("count") <= most)).orderBy(F.desc("count"), "word").limit(VOCABULARY)
    vocabulary = [row.word for row in telling.collect()]
    if not vocabulary:
        return texts.sparkSession.createDataFrame([], TOPIC_SHARES)

    counted = CountVectorizerModel.from_vocabulary(vocabulary, "words", "features").transform(texts)
    counted = cut_lineage(counted.select("room_id", "features"))
    model = LDA(k=topics, seed=1, subsamplingRate=0.2).fit(counted)
    # Messages without a known word have no weights above 0.
    weights = model.transform(counted).select("room_id", vector_to_array("topicDistribution").alias("weights")).where("weights[0] > 0")
    shares = weights.select("room_id", F.posexplode("weights").alias("topic", "weight")).groupBy("room_id", "topic").agg(
        F.avg("weight").alias("share"), F.count("*").alias("messages")
    )
    described = [(row.topic, [vocabulary[i] for i in row.termIndices]) for row in model.describeTopics(words).collect()]
    named = texts.sparkSession.createDataFrame(described, "topic int, words array<string>")
    return shares.join(named, "topic").select("room_id", "topic", "share", "messages", "words")
