"""Conversations of a room: messages with no long silence between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def room_conversations(state: DataFrame, silence_minutes: int = 30) -> DataFrame:
    """Split each room's messages wherever more than ``silence_minutes`` pass without one.

    ``state`` has rows of ``message_state``; those without ``posted_at`` are left
    out, and those without a room form one of their own. Each day of a room is
    split by itself first, and then neighbouring stretches are put together. So
    a busy room is spread over as many tasks as it has days.
    """

    def starts(before: Column, at: Column) -> Column:
        silent = F.unix_micros(at) - F.unix_micros(before) > silence_minutes * 60_000_000
        return F.coalesce(silent, F.lit(True)).cast("int")

    # A struct is never null, so that rows without a room can be joined like others.
    rows = state.where("posted_at is not null").select(
        F.struct("room_id").alias("room"), F.to_date("posted_at").alias("day"), "posted_at", "id", "owner_user_id"
    )
    in_day = Window.partitionBy("room", "day").orderBy("posted_at", "id")
    rows = rows.withColumn("starts", starts(F.lag("posted_at").over(in_day), F.col("posted_at"))).withColumn("part", F.sum("starts").over(in_day))
    parts = rows.groupBy("room", "day", "part").agg(F.min("posted_at").alias("first"), F.max("posted_at").alias("last"))
    in_room = Window.partitionBy("room").orderBy("first")
    parts = parts.withColumn("starts", starts(F.lag("last").over(in_room), F.col("first"))).select(
        "room", "day", "part", F.max(F.when(F.col("starts") == 1, F.col("first"))).over(in_room).alias("started_at")
    )
    return rows.drop("starts").join(parts, ["room", "day", "part"]).groupBy("room", "started_at").agg(
        F.max("posted_at").alias("ended_at"), F.min(F.when(F.col("posted_at") == F.col("started_at"), F.col("id"))).alias("first_id"),
        F.count("*").alias("messages"), F.count_distinct("owner_user_id").alias("participants"),
    ).select("room.room_id", "started_at", "ended_at", "first_id", "messages", "participants")
