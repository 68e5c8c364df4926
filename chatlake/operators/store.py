"""The message store: current versions, projections and export.

The store is an append-only log of message documents (one row per write,
ordered by ``load_seq``). The current version of a message is its last
write, even when that write knows less than an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.schemas import MESSAGE_FIELD_NAMES


def latest_by_key(df: DataFrame, key: str | list[str], order: str | list[str], columns=None) -> DataFrame:
    """Keep, per ``key``, the row with the largest ``order`` (last write wins).

    Planned as one aggregate over the key: ``max_by`` of the row as a struct.
    Rows of one key are combined before the shuffle (partial aggregation), so
    a key written millions of times sends one row per map task, not all its
    versions, to a single reducer.
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    columns = [c for c in (columns or df.columns) if c not in keys]
    order_expr = F.col(orders[0]) if len(orders) == 1 else F.struct(*[F.col(c) for c in orders])
    row = F.struct(*[F.col(c) for c in columns])
    picked = df.groupBy(*keys).agg(F.max_by(row, order_expr).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in columns])


def current_messages(docs: DataFrame, extra=("load_id", "load_seq"), columns=None) -> DataFrame:
    """One row per message id: the stored document with the largest ``load_seq``.

    ``columns`` narrows the result to the fields a job needs; the scan then
    reads only those (plus ``id`` and ``load_seq``), which matters because
    ``content`` dominates the width of the store.
    """
    cols = list(columns) if columns else MESSAGE_FIELD_NAMES + [c for c in extra if c not in MESSAGE_FIELD_NAMES]
    if "id" not in cols:
        cols = ["id"] + cols
    scan = cols + (["load_seq"] if "load_seq" not in cols else [])
    # Ids are never NULL in the store; saying so up front keeps the plan the
    # same on both sides of a self-join, so Spark reuses one shuffle for both.
    keyed = docs.select(*scan).where(F.col("id").isNotNull())
    return latest_by_key(keyed, "id", "load_seq", columns=cols).select(*cols)


def message_texts(messages: DataFrame) -> DataFrame:
    """The narrow table shared by the text statistics."""
    return messages.select("owner_user_id", "owner_user_name", "content", "id")


def message_documents(messages: DataFrame) -> DataFrame:
    """Each message as a JSON document with exactly the sixteen stored fields.

    NULL values are written as JSON null instead of being dropped.
    """
    doc = F.to_json(
        F.struct(*[F.col(c) for c in MESSAGE_FIELD_NAMES]),
        {"ignoreNullFields": "false"},
    )
    return messages.select("id", doc.alias("doc"))


def messages_needing_history(messages: DataFrame) -> DataFrame:
    """Messages that are edited or pinned but whose details are unknown.

    ``reason`` is 'edits', 'pins' or 'edits,pins'. Their history pages are
    the ones to capture next.
    """
    need_edits = F.coalesce(F.col("edited") & F.col("edits").isNull(), F.lit(False))
    need_pins = F.coalesce(F.col("pinned") & F.col("pins").isNull(), F.lit(False))
    reason = F.concat_ws(
        ",",
        F.when(need_edits, F.lit("edits")),
        F.when(need_pins, F.lit("pins")),
    )
    return messages.where(need_edits | need_pins).select("id", reason.alias("reason"))
