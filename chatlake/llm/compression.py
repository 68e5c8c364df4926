"""What classifiers that compare compressed lengths have in common."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.llm.texts import pieces_from_all_over


def first_by_hash(labels: DataFrame, label_col: str, per_class: tuple[int, int]) -> DataFrame:
    """``id`` and ``label`` of at most so many rows with label 0 and 1 as ``per_class`` says.

    Every task keeps only its own first rows, so none has to sort a whole class.
    """
    known = labels.select("id", F.col(label_col).cast("int").alias("label"))
    zeros, ones = (known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(per_class[label]) for label in (0, 1))
    return zeros.union(ones)


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_class: tuple[int, int], chars: int) -> dict[int, list[str]]:
    """For labels 0 and 1, the texts of at most so many labelled documents as ``per_class`` says, ``chars`` characters from all over each.

    ``labels`` and ``docs`` share the column ``id``. Documents are chosen by
    hash from the labels alone, so that no text is shuffled.
    """
    chosen = first_by_hash(labels, label_col, per_class)
    rows = (
        docs.join(F.broadcast(chosen), "id").select("label", "id", pieces_from_all_over(F.col("text"), chars).alias("text"))
        .where("text <> ''").collect()
    )
    rows.sort()
    return {label: [row["text"] for row in rows if row["label"] == label] for label in (0, 1)}


def train_dictionary(samples: list[bytes], size: int, segment: int, common: int) -> bytes:
    """A zstandard dictionary of what ``samples`` share; their own text where that is too little to train on."""
    try:
        return zstandard.train_dictionary(size, samples, k=segment, d=common).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-size:]


def compressor(
    dictionary: bytes, parameters: zstandard.ZstdCompressionParameters, raw: bool = False
) -> zstandard.ZstdCompressor:
    """A compressor that can copy from ``dictionary`` and, unless ``raw``, starts with its symbol statistics."""
    if len(dictionary) < 8:
        return zstandard.ZstdCompressor(compression_params=parameters)
    kind = zstandard.DICT_TYPE_RAWCONTENT if raw else zstandard.DICT_TYPE_AUTO
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=kind)
    content.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=parameters)


def fit_probability(values: np.ndarray, labels: np.ndarray, penalty: float = 1e-2) -> tuple[float, float]:
    """Intercept and slope of the logistic curve from ``values`` to the chance of label 1."""
    if not len(labels) or labels.min() == labels.max():
        rate = (labels.sum() + 0.5) / (len(labels) + 1)
        return float(np.log(rate / (1 - rate))), 0.0
    columns, weights = np.stack([np.ones(len(values)), values], axis=1), np.zeros(2)
    for _ in range(50):
        chance = probability(columns @ weights)
        slope = columns.T @ (labels - chance) - penalty * weights
        curve = (columns * (chance * (1 - chance))[:, None]).T @ columns + penalty * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(curve, slope), -5, 5)
    return float(weights[0]), float(weights[1])


def probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def score_rows(docs: DataFrame, text_col: str, scorer: Callable[[], Callable[[Iterable[str | None]], np.ndarray]]) -> DataFrame:
    """Each row as the struct ``document``, with the ``score`` of its text.

    ``scorer`` makes, once in each task, the function from texts to scores.
    Texts are read out of the struct one at a time, so that a task holds them once.
    """
    place = docs.columns.index(text_col)
    rows = docs.select(F.struct("*").alias("document"))

    def run(batches):
        scores = scorer()
        for batch in batches:
            texts = (text.as_py() for text in batch["document"].field(place))
            yield pa.RecordBatch.from_arrays([batch["document"], pa.array(scores(texts), pa.float64())], ["document", "score"])

    return rows.mapInArrow(run, f"document {rows.schema['document'].dataType.simpleString()}, score double")
