"""The training-data operators applied to a folder of tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame keyed by
the table's own integer id. Digests stand for texts, so results stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm.byte_bpe import decode_ids, encode_texts
from chatlake.llm.centroids import cluster_vectors
from chatlake.llm.exact_duplicates import exact_duplicates
from chatlake.llm.language_id import identify_language
from chatlake.llm.near_duplicates import near_duplicates
from chatlake.llm.packing import pack_documents
from chatlake.llm.quality import score_quality
from chatlake.llm.repeated_lines import drop_repeated_lines
from chatlake.llm.source_mixing import mix_sources
from chatlake.llm.toxicity import score_toxicity
from chatlake.llm.url_rules import judge_urls
from chatlake.llm.vector_search import top_inner_products
from chatlake.sources.tables import table_path

URL_RULES = """
SELECT * FROM VALUES
  ('net', '/', 'block'),
  ('example.net', '/en/', 'allow'),
  ('example.com', '/de/', 'block'),
  ('org', '/fr/', 'allow')
AS rules(host, path, verdict)
"""


def _table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name)).select(*columns)


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the part that nothing is learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the lines that earlier ones have."""
    kept = drop_repeated_lines(_table(spark, tables_dir, "documents", "doc_id", "text"))
    return kept.select(
        "document.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )


def equal_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stays of those with an equal text."""
    found = exact_duplicates(_table(spark, tables_dir, "documents", "doc_id", "text"), hash_all=True)
    return found.withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    held_out = _held_out(4, 2)
    found = identify_language(docs, ~held_out)
    return found.withColumnRenamed("id", "doc_id").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding, by inner product in steps of 1/1024."""
    rows = _table(spark, tables_dir, "embeddings", "vec_id", "embedding")
    finite = "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    rows = rows.where(finite).select("vec_id", steps.alias("vector"))
    found = top_inner_products(rows, F.col("vec_id") % 100 == 0)
    return found.withColumnRenamed("id", "vec_id")


def token_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens, packed into training sequences."""
    return pack_documents(_table(spark, tables_dir, "documents", "doc_id", "text")).withColumnRenamed("id", "doc_id")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    found = judge_urls(_table(spark, tables_dir, "pages", "page_id", "url"), spark.sql(URL_RULES))
    return found.select("page.page_id", "host", "path", "rule", "verdict")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, repeated or left out so that small sources count for more, in random order."""
    mixed = mix_sources(_table(spark, tables_dir, "documents", "doc_id", "text", "lang", "source", "n_chars"))
    return mixed.select("document.*", "rate", "copy", "shuffle_key")


def _scored(spark: SparkSession, tables_dir: str, score, label: str, least: float) -> DataFrame:
    """Scores of all documents, learned from the labels of four fifths of them."""
    held_out = _held_out(5, 0)
    labels = _table(spark, tables_dir, "labels", "doc_id", label).where(~held_out)
    found = score(_table(spark, tables_dir, "documents", "doc_id", "text"), labels).select("document.doc_id", "score")
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    return _scored(spark, tables_dir, score_toxicity, "toxic", 0.5)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality."""
    return _scored(spark, tables_dir, score_quality, "quality", 0.3)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the first of those that links of 85 % equal four-word shingles reach."""
    found = near_duplicates(_table(spark, tables_dir, "documents", "doc_id", "text"), words=4, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    decoded = decode_ids(encode_texts(_table(spark, tables_dir, "documents", "doc_id", "text")))
    return decoded.select(
        F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding of 64 numbers in one of 40 clusters, in steps of 1/256."""
    rows = _table(spark, tables_dir, "embeddings", "vec_id", "embedding")
    finite = "size(embedding) = 64 and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    found = cluster_vectors(rows.where(finite).select("vec_id", steps.alias("vector")))
    return found.withColumnRenamed("id", "vec_id")
