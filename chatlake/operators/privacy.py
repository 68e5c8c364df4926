"""Erasing users from stored messages: what they wrote, and their names on other people's messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def erase_users(messages: DataFrame, users: list[int]) -> DataFrame:
    """``messages`` without a trace of ``users``, who are known by their ids, never by their names.

    Their own messages lose their content and author, and they no longer appear
    as editor or pinner. All else stays, also what others wrote about them.
    Erasing again changes nothing.
    """

    def erased(user: Column) -> Column:
        return F.coalesce(user.isin(users), F.lit(False))

    owned, edited = erased(F.col("owner_user_id")), erased(F.col("editor_user_id"))
    # The list of names can be shorter than that of ids, or there without it. It goes first, while all ids are in place.
    names = F.filter("pinner_user_names", lambda name, place: ~erased(F.get("pinner_user_ids", place)))
    return messages.withColumn("pinner_user_names", names).withColumns({
        "content": F.when(~owned, F.col("content")),
        "owner_user_id": F.when(owned, F.lit(0).cast("bigint")).otherwise(F.col("owner_user_id")),
        "owner_user_name": F.when(owned, F.lit("unknown")).otherwise(F.col("owner_user_name")),
        "editor_user_id": F.when(~edited, F.col("editor_user_id")),
        "editor_user_name": F.when(~edited, F.col("editor_user_name")),
        "pinner_user_ids": F.filter("pinner_user_ids", lambda user: ~erased(user)),
    })
