"""Loads and reports that write tables: store upserts, archive, leaderboards, results.

Every written table lives under the shared folder the session names in
``spark.checkpoint.dir`` (see ``chatlake.sources.storage``); each job run
gets its own folder and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlake import schemas
from chatlake.operators import content, extract, partitioning, privacy, stats, store
from chatlake.sources import message_store, sinks, storage, tables

TOP_POSTERS_BOARD = "top25_posters"

STORE_COLUMNS = schemas.MESSAGE_FIELD_NAMES + ["load_id", "load_seq"]


def write_message_store(docs: DataFrame, path: str) -> None:
    """Upsert every load of ``docs`` into the store at ``path`` (one partition per load).

    Replaying a load rewrites only that load's partition with the same rows.
    """
    sinks.upsert_batches(docs.select(*STORE_COLUMNS), path, key="id", batch_column="load_id", order="load_seq")


def read_message_store(spark: SparkSession, path: str) -> DataFrame:
    """The store: per id, the document with the largest load_seq."""
    fields = [f for f in schemas.MESSAGE_DOCS.fields if f.name in STORE_COLUMNS]
    return sinks.read_keyed(spark, path, key="id", schema=T.StructType(fields), order="load_seq").select(*STORE_COLUMNS)


def upsert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every load of message_docs to a fresh store and read the store back."""
    path = storage.fresh_dir(spark, "message_store")
    write_message_store(tables.message_docs(spark, tables_dir), path)
    return read_message_store(spark, path)


# Users who asked to be erased from this archive.
ERASED_USERS = [7, 1000002, 1000009]


def write_erased_store(docs: DataFrame, path: str, users: list[int]) -> None:
    """Write the current messages of ``docs`` anew to the store at ``path``, without a trace of ``users``.

    Earlier versions are not copied, so no file of the new store holds what was
    erased; delete the old store once readers have moved. The ids stay beside
    the messages for ``load_into_erased_store``.
    """
    docs.sparkSession.createDataFrame([(user,) for user in users], "user_id bigint").write.parquet(f"{path}/erased")
    write_message_store(privacy.erase_users(store.current_messages(docs), users), f"{path}/messages")


def load_into_erased_store(docs: DataFrame, path: str) -> None:
    """Add loads to a store that ``write_erased_store`` made; users erased from it don't come back."""
    users = [row["user_id"] for row in docs.sparkSession.read.parquet(f"{path}/erased").collect()]
    write_message_store(privacy.erase_users(docs, users), f"{path}/messages")


def erase_users(spark: SparkSession, tables_dir: str, users: list[int] | None = None) -> DataFrame:
    """Write the message store anew without ``users`` and read it back."""
    path = storage.fresh_dir(spark, "erased_store")
    write_erased_store(tables.message_docs(spark, tables_dir), path, ERASED_USERS if users is None else users)
    return read_message_store(spark, f"{path}/messages").select(*schemas.MESSAGE_FIELD_NAMES)


ARCHIVE_COLUMNS = ["seq", "url", "entity_id", "captured_at", "body"]


def write_page_archive_batch(pages: DataFrame, path: str, batch_id: int) -> None:
    """Append a batch of captured pages to the archive; replaying the batch adds nothing."""
    sinks.upsert_keyed(pages.select(*ARCHIVE_COLUMNS), path, key="seq", batch_id=batch_id)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return sinks.read_keyed(spark, path, key="seq", schema=schemas.PAGE_CAPTURES).select(*ARCHIVE_COLUMNS)


def write_page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the captured pages to a page archive keyed by seq and read it back."""
    path = storage.fresh_dir(spark, "page_archive")
    write_page_archive_batch(tables.page_captures(spark, tables_dir), path, batch_id=0)
    return read_archive(spark, path)


def write_results(spark: SparkSession, tables_dir: str, batch_id: int = 0) -> DataFrame:
    """Upsert the image catalogue into a results table keyed by img_url; read it back."""
    catalog = content.image_catalog(store.current_messages(tables.message_docs(spark, tables_dir), columns=["content"]))
    path = storage.fresh_dir(spark, "images")
    sinks.upsert_keyed(catalog, path, key="img_url", batch_id=batch_id)
    return sinks.read_keyed(spark, path, key="img_url", schema=catalog.schema)


def publish_board(board: DataFrame, path: str) -> None:
    """Replace the boards present in ``board`` in the leaderboards table at ``path``."""
    sinks.replace_partition(board.select("author", "count", "rank", "board"), path, "board")


def read_leaderboards(spark: SparkSession, path: str) -> DataFrame:
    return sinks.read_partitioned(spark, path, schemas.LEADERBOARD)


def publish_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the top posters board under its name and read the leaderboards table back."""
    messages = store.current_messages(tables.message_docs(spark, tables_dir), columns=["owner_user_name"])
    board = stats.top_posters(messages).withColumn("board", F.lit(TOP_POSTERS_BOARD))
    path = storage.fresh_dir(spark, "leaderboards")
    publish_board(board, path)
    return read_leaderboards(spark, path)


def stats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics report: posters and phrase boards as leaderboards, and the image catalogue.

    The current messages are worked out once for all of it. Boards are replaced whole in the leaderboards table and the
    image catalogue is upserted by img_url. Returns the leaderboards.
    """
    docs = tables.message_docs(spark, tables_dir)
    messages = storage.cut_lineage(store.current_messages(docs, columns=["owner_user_name", "content"]))
    posters = stats.posts_per_author(messages).select(F.lit(TOP_POSTERS_BOARD).alias("board"), "author", "count")
    phrases = stats.board_counts(messages, tables.phrase_boards(spark, tables_dir))
    boards = stats.rank_boards(posters.unionByName(phrases))
    out = storage.fresh_dir(spark, "stats_report")
    publish_board(boards, f"{out}/leaderboards")
    catalog = content.image_catalog(messages)
    sinks.upsert_keyed(catalog, f"{out}/images", key="img_url", batch_id=0)
    return read_leaderboards(spark, f"{out}/leaderboards")


BACKFILL_COLUMNS = [
    "id",
    "content",
    "owner_user_id",
    "owner_user_name",
    "parent_message_id",
    "edited",
    "edits",
    "stars",
    "starred",
    "starred_by_you",
    "pinned",
    "pins",
]


def backfill(pages: DataFrame, out: str, batch_id: int = 0, complete_only: bool = False) -> dict:
    """Load captured transcript pages into a message store under ``out``.

    Parses every capture once (kept on the executors' disks until the three
    outputs are written), writes rejected captures to ``rejects``,
    marker-count mismatches to ``audit``, and upserts the messages of accepted
    captures into ``messages`` by id (last capture wins). Re-running the same
    batch rewrites the same partitions. With ``complete_only``, captures that
    were cut short are rejected too.
    """
    refused = extract.cut_short() if complete_only else None
    parsed = extract.parse_transcript_pages(pages, refused=refused).persist(StorageLevel.DISK_ONLY)
    try:
        accepted, rejects = extract.split_rejects(parsed)
        sinks.write_batch(rejects, f"{out}/rejects", batch_id)
        sinks.write_batch(extract.audit_extraction(parsed), f"{out}/audit", batch_id)
        messages = extract.extract_messages(accepted)
        sinks.upsert_keyed(
            messages.select(*BACKFILL_COLUMNS, "seq", "pos"), f"{out}/messages", key="id", batch_id=batch_id, order=["seq", "pos"]
        )
    finally:
        parsed.unpersist()
    return {"rejects": f"{out}/rejects", "audit": f"{out}/audit", "messages": f"{out}/messages"}


def read_backfilled(spark: SparkSession, out: str) -> DataFrame:
    """The message store under ``out``: per id, the message from the newest capture that has it."""
    fields = [f for f in extract.MESSAGE_ROW.fields if f.name in BACKFILL_COLUMNS] + [
        T.StructField("seq", T.LongType()),
        T.StructField("pos", T.IntegerType()),
    ]
    stored = sinks.read_keyed(spark, f"{out}/messages", key="id", schema=T.StructType(fields), order=["seq", "pos"])
    return stored.select(*BACKFILL_COLUMNS)


def _load_transcripts(parsed: DataFrame, path: str, batch: str) -> DataFrame:
    """Quarantine rejected pages, report those whose markers were miscounted, and return the rest's messages."""
    _, rejects = extract.split_rejects(parsed)
    message_store.write_report(rejects, path, "rejects", batch)
    message_store.write_report(extract.audit_extraction(parsed), path, "audit", batch)
    return extract.extract_messages(parsed)


def load_captures(pages: DataFrame, path: str, batch: str) -> None:
    """Load captured transcript pages into the message store at ``path``, each message dated by its capture.

    Captures that are cut short, have no time or cannot be read go to the
    table ``rejects`` beside the messages (url, seq, error).
    """
    captures = pages.where(extract.is_transcript()).dropDuplicates(["seq"])
    refused = F.when(F.col("captured_at").isNull(), "capture has no time").otherwise(extract.cut_short())
    parsed = storage.cut_lineage(extract.parse_transcript_pages(captures, refused=refused))
    messages = _load_transcripts(parsed, path, batch)
    dated = messages.join(captures.select("seq", F.unix_micros("captured_at").alias("at")), "seq")
    version = F.array(F.col("at"), F.lit(1).cast("bigint"), F.col("seq"), F.col("pos").cast("bigint"))
    message_store.write_messages(dated.withColumn("version", version).withColumn("source", F.lit("page")), path, batch)


def load_saved_pages(spark: SparkSession, folder: str, path: str, batch: str = "saved") -> None:
    """Load every transcript page saved as ``<number>.html`` anywhere under ``folder`` into the message store at ``path``.

    Of several files with a message, the one with the highest number counts. A
    file that is cut short or cannot be read is rejected whole, and the load goes
    on; ``rejects`` and ``audit`` (files whose message markers were miscounted)
    are kept beside the messages.
    """
    files = partitioning.gather(tables.read_page_files(spark, folder))
    parsed = storage.cut_lineage(extract.parse_transcripts(files, F.lit(False), extract.cut_short()))
    messages = _load_transcripts(parsed, path, batch)
    version = F.array(F.col("seq"), F.xxhash64("url"), F.col("pos").cast("bigint"))
    message_store.write_messages(messages.withColumn("version", version).withColumn("source", F.lit("file")), path, batch)


def read_saved_pages(spark: SparkSession, path: str) -> DataFrame:
    """The store that ``load_saved_pages`` fills, with the number of the file that each message is from."""
    stored = message_store.read_messages(spark, path)
    return stored.select("id", F.col("version")[0].alias("file_number"), *message_store.FIELDS[1:])


def archive_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the archive of captured pages into a fresh store and read the store back."""
    out = storage.fresh_dir(spark, "backfill")
    backfill(tables.page_captures(spark, tables_dir), out)
    return read_backfilled(spark, out)


REJECTS = T.StructType([T.StructField("seq", T.LongType()), T.StructField("url", T.StringType()), T.StructField("error", T.StringType())])
AUDIT = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("expected", T.LongType()),
        T.StructField("extracted", T.LongType()),
    ]
)


def _backfilled(spark: SparkSession, tables_dir: str) -> dict:
    return backfill(tables.page_captures(spark, tables_dir), storage.fresh_dir(spark, "backfill"))


def split_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the captured pages; returns the table of those that cannot be loaded, with the reason."""
    return sinks.read_partitioned(spark, _backfilled(spark, tables_dir)["rejects"], REJECTS)


def audit_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the captured pages; returns those whose message-marker count differs from the rows extracted."""
    return sinks.read_partitioned(spark, _backfilled(spark, tables_dir)["audit"], AUDIT)


def load_months(pages: DataFrame, out: str) -> None:
    """Load transcript captures into the store under ``out``, in one run per UTC month of capture.

    The store lasts: months that earlier calls loaded stay, and loading one
    again changes nothing. Captures without a time are rejected, as batch 0.
    An archive in order of time has a month in one place, so each month is
    dealt to all tasks.
    """
    tasks = pages.sparkSession.sparkContext.defaultParallelism
    captures = pages.where(extract.is_transcript())
    undated = captures.where("captured_at is null").select("seq", "url", F.lit("capture has no time").alias("error"))
    sinks.write_batch(undated, f"{out}/rejects", 0)
    months = captures.where("captured_at is not null").select(F.trunc("captured_at", "month").alias("month")).distinct()
    for first in sorted(row["month"] for row in months.collect()):
        start = F.lit(first).cast("timestamp")
        end = F.add_months(F.lit(first), 1).cast("timestamp")
        in_month = (F.col("captured_at") >= start) & (F.col("captured_at") < end)
        backfill(captures.where(in_month).repartition(tasks), out, batch_id=first.year * 100 + first.month, complete_only=True)


def _month(time) -> "F.Column":
    """The month of ``time`` as a number such as 202403."""
    return F.year(time) * 100 + F.month(time)


def monthly_report(pages: DataFrame, out: str) -> DataFrame:
    """What each month's run added to the store under ``out``, replaced there and rejected."""
    spark = pages.sparkSession
    captures = pages.where(extract.is_transcript() & F.col("captured_at").isNotNull()).groupBy(_month(F.col("captured_at")).alias("batch_id")).agg(F.count("*").alias("captures"))
    rejects = spark.read.schema("seq bigint, batch_id bigint").parquet(f"{out}/rejects").groupBy("batch_id").agg(F.count("*").alias("rejected"))
    # A run writes each message id once; the first run that did so added it.
    written = spark.read.schema("id bigint, batch_id bigint").parquet(f"{out}/messages")
    runs = written.groupBy("batch_id").agg(F.count("*").alias("written"))
    firsts = written.groupBy("id").agg(F.min("batch_id").alias("batch_id")).groupBy("batch_id").agg(F.count("*").alias("added"))
    report = captures.join(rejects, "batch_id", "left").join(runs, "batch_id", "left").join(firsts, "batch_id", "left").fillna(0)
    month = F.make_date((F.col("batch_id") / 100).cast("int"), (F.col("batch_id") % 100).cast("int"), F.lit(1))
    return report.select(
        month.alias("month"), "captures", "rejected", "added", (F.col("written") - F.col("added")).alias("replaced"),
        F.sum("added").over(Window.orderBy("batch_id")).alias("stored"),  # one row per month
    )


def monthly_store_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the captured transcript pages month by month into one lasting store; returns what each run did."""
    pages = tables.page_captures(spark, tables_dir)
    out = storage.fresh_dir(spark, "monthly_store")
    load_months(pages, out)
    return monthly_report(pages, out)
