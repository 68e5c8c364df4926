"""From raw documents to packed training sequences.

The corpus loses toxic documents, lines that repeat across documents and near
duplicates; its sources are then mixed so that small ones count for more, and
the result is packed into sequences. Each stage takes and returns a table of
documents (the last returns the pieces of the sequences), and each result is
written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm.compression import score_rows
from chatlake.llm.near_duplicates import near_duplicates
from chatlake.llm.packing import pack_documents
from chatlake.llm.repeated_lines import drop_repeated_lines
from chatlake.llm.source_mixing import mix_sources
from chatlake.llm.toxicity import learn_toxicity
from chatlake.sources.storage import fresh_dir
from chatlake.sources.tables import table_path

MOST_TOXIC = 0.5


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic, judged by what the labelled ones teach.

    All documents stay if that tells none apart, as with labels of one kind or none.
    """
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    model = learn_toxicity(docs, labels)
    if not model.tells_apart:
        return docs
    return score_rows(docs, "text", model.scorer).where(F.col("score") < MOST_TOXIC).select("document.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that an earlier one has; a null text stays null."""
    kept = drop_repeated_lines(docs)
    text = F.when(F.col("document.text").isNotNull(), F.col("kept_text"))
    changed = F.col("document").withField("text", text).withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return kept.select(changed.alias("document")).select("document.*")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near duplicates; a row without id stays."""
    later = near_duplicates(docs).where("component <> id").select(F.col("id").alias("doc_id"))
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that small sources count for more, in random order."""
    return mix_sources(docs).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents and their places in training sequences."""
    return pack_documents(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; results are kept below the shared folder."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
