"""Standing of users in the reply network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.sources.storage import cut_lineage

# Share of a user's score that comes from replies; the rest is the same for everyone.
FROM_REPLIES = 0.85
TOLERANCE = 0.001


def reply_counts(messages: DataFrame) -> DataFrame:
    """How often each user answered each other one: ``sender``, ``receiver``, ``replies``.

    Replies to oneself and from or to the unknown user (0) don't count.
    """
    answers = messages.where("parent_message_id is not null and owner_user_id <> 0").select(
        F.col("parent_message_id").alias("id"), F.col("owner_user_id").alias("sender")
    )
    answered = messages.where("owner_user_id <> 0").select("id", F.col("owner_user_id").alias("receiver"))
    return answers.join(answered, "id").where("sender <> receiver").groupBy("sender", "receiver").agg(F.count("*").alias("replies"))


def reply_influence(messages: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Score users by the replies they get, where those of much-answered users weigh more (PageRank).

    Each round passes scores along the replies. What one round changes bounds
    all later changes, so rounds end once every score is within ``tolerance``
    of the exact one. Scores add up to 1; no replies give no rows.
    """
    replies = cut_lineage(reply_counts(messages))
    ends = replies.select(F.col("sender").alias("user_id"), F.col("replies").alias("sent"), F.lit(0).alias("received")).unionByName(
        replies.select(F.col("receiver").alias("user_id"), F.lit(0).alias("sent"), F.col("replies").alias("received"))
    )
    users = cut_lineage(ends.groupBy("user_id").agg(F.sum("sent").alias("replies_sent"), F.sum("received").alias("replies_received")))
    count, silent = users.agg(F.count("*"), F.count_if(F.col("replies_sent") == 0)).first()
    shares = cut_lineage(
        replies.join(users.select(F.col("user_id").alias("sender"), "replies_sent"), "sender")
        .select("sender", F.col("receiver").alias("user_id"), (F.col("replies") / F.col("replies_sent")).alias("share"))
    )
    scores = users.withColumn("score", F.lit(1 / max(count, 1)))
    idle, change = silent / max(count, 1), float(count)
    while change * FROM_REPLIES / (1 - FROM_REPLIES) > tolerance * (1 - FROM_REPLIES) / max(count, 1):
        passed = shares.join(scores.select(F.col("user_id").alias("sender"), "score"), "sender").groupBy("user_id").agg(
            F.sum(F.col("score") * F.col("share")).alias("passed")
        )
        base = (1 - FROM_REPLIES + FROM_REPLIES * idle) / count
        score = F.lit(base) + FROM_REPLIES * F.coalesce("passed", F.lit(0.0))
        scores = cut_lineage(
            scores.withColumnRenamed("score", "before").drop("change").join(passed, "user_id", "left")
            .select("user_id", "replies_sent", "replies_received", score.alias("score"), F.abs(score - F.col("before")).alias("change"))
        )
        change, idle = scores.agg(F.sum("change"), F.coalesce(F.sum(F.when(F.col("replies_sent") == 0, F.col("score"))), F.lit(0.0))).first()
    return scores.select("user_id", "replies_sent", "replies_received", "score")
