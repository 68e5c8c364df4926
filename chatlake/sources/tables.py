"""Declared-schema readers for the archive's tables.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet``. Every reader applies the schema from
``chatlake.schemas`` (no inference), so Parquet column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read one table with a declared schema; ``fmt`` may be parquet or json."""
    return spark.read.schema(schema).format(fmt).load(path)


def page_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "page_captures"), schemas.PAGE_CAPTURES)


def activity_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "activity_frames"), schemas.ACTIVITY_FRAMES)


def message_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "message_docs"), schemas.MESSAGE_DOCS)


def phrase_boards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "phrase_boards"), schemas.PHRASE_BOARDS)


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan stored message documents (Parquet or JSON lines); absent fields are NULL."""
    return read_table(spark, path, schemas.MESSAGE_DOCS, fmt)


# Page kinds by URL path, after the scheme and host are removed.
PAGE_KIND_PATTERNS = [
    ("transcript_landing", r"^/transcript/[0-9]+$"),
    ("transcript", r"^/transcript/"),
    ("history", r"^/messages/[0-9]+/history$"),
    ("profile", r"^/users/[0-9]+$"),
    ("room_info", r"^/rooms/info/[0-9]+$"),
    ("pingable", r"^/rooms/pingable/[0-9]+$"),
    ("present", r"^/rooms/[0-9]+$"),
]

SITE = "https://chat.example.net"


def url_path(url_col, site: str = SITE):
    """The path of an absolute URL on ``site`` (the URL unchanged otherwise)."""
    return F.when(url_col.startswith(site), F.substring(url_col, len(site) + 1, 1 << 30)).otherwise(
        url_col
    )


def page_kind(url_col, site: str = SITE):
    """Label a captured page by its URL path; 'other' when no kind matches."""
    path = url_path(url_col, site)
    expr = None
    for kind, pattern in PAGE_KIND_PATTERNS:
        cond = path.rlike(pattern)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr.otherwise(F.lit("other"))


def with_page_kind(pages: DataFrame, site: str = SITE) -> DataFrame:
    return pages.withColumn("kind", page_kind(F.col("url"), site))


def read_page_archive(spark: SparkSession, path: str, site: str = SITE) -> DataFrame:
    """One row per capture of the page archive, labelled by page kind.

    NULL and empty bodies are kept, so that loads can report them.
    """
    pages = read_table(spark, path, schemas.PAGE_CAPTURES)
    return with_page_kind(pages, site).select("url", "seq", "entity_id", "body", "kind")


def read_page_files(spark: SparkSession, root: str) -> DataFrame:
    """Read a tree of saved ``*.html`` files, one row per file.

    ``url`` is the file path and ``seq`` the numeric file stem (0 when the
    stem is not a number). Spark's file scan skips empty files and names
    starting with '_' or '.'.
    """
    raw = spark.read.text(
        root, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.html"
    ).select(F.col("_metadata.file_path").alias("url"), F.col("value").alias("body"))
    stem = F.regexp_extract(F.col("url"), r"([^/]+)\.html$", 1)
    return raw.select(
        "url",
        F.coalesce(stem.try_cast("bigint"), F.lit(0).cast("bigint")).alias("seq"),
        F.lit(None).cast("bigint").alias("entity_id"),
        "body",
    )
