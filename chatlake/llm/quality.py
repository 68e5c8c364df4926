"""Text quality by compression.

Two zstandard dictionaries are built from good and from bad labelled text. A
document is compressed with each; the difference of the two sizes, relative
to the larger, becomes a calibrated score.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.llm.compression import compressor, fit_probability, labelled_sample, probability, score_rows, train_dictionary

# What is learned from: bad and good documents, and characters from all over each.
SAMPLE_DOCS = (4000, 4000)
SAMPLE_CHARS = 4000
DICTIONARY_BYTES = 65536
# Texts are compressed in blocks of so many bytes, so that a long text doesn't become its own dictionary.
BLOCK_BYTES = 1024


def _settings() -> zstandard.ZstdCompressionParameters:
    return zstandard.ZstdCompressionParameters.from_level(
        3, source_size=BLOCK_BYTES, dict_size=DICTIONARY_BYTES, write_content_size=False, write_checksum=False, write_dict_id=False
    )


@dataclass
class QualityModel:
    """Dictionaries and the curve from the difference in size to a score."""

    bad: bytes
    good: bytes
    curve: tuple[float, float] = (0.0, 0.0)

    @classmethod
    def fit(cls, texts: dict[int, list[str]]) -> QualityModel:
        """Learn from texts with label 0 (bad) and 1 (good): dictionaries from one half, the curve from the other."""
        model = cls(*(train_dictionary([t.encode(errors="replace") for t in texts[k][::2]], DICTIONARY_BYTES, 32, 6) for k in (0, 1)))
        rest = {label: texts[label][1::2] for label in (0, 1)}
        model.curve = fit_probability(model.differences(rest[0] + rest[1]), np.repeat([0, 1], [len(rest[0]), len(rest[1])]))
        return model

    def differences(self, texts: Iterable[str | None]) -> np.ndarray:
        """Size with the bad dictionary less size with the good one, over the larger; 0 for an empty text."""
        bad, good = compressor(self.bad, _settings()), compressor(self.good, _settings())
        out = []
        for text in texts:
            data = (text or "").encode(errors="replace")
            blocks = [data[start : start + BLOCK_BYTES] for start in range(0, len(data), BLOCK_BYTES)]
            as_bad, as_good = (sum(len(c.compress(block)) for block in blocks) for c in (bad, good))
            out.append((as_bad - as_good) / max(as_bad, as_good, 1))
        return np.array(out, dtype=float) * 10

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        return probability(self.curve[0] + self.curve[1] * self.differences(texts))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Score every whole text for quality, from 0 to 1 (likely good).

    ``labels`` has ``id_col`` and ``label_col`` (1: good, 0: bad) of the
    documents to learn from; what is learned is bounded by ``SAMPLE_DOCS`` and
    ``SAMPLE_CHARS``. Returns ``document`` (the input row as a struct) and
    ``score``. Null and empty texts score like a text that both dictionaries
    compress equally. With labels of one kind or none, every text gets the
    same score. Each row is judged by itself, so repeated rows and ids do no harm.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col))
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    model = QualityModel.fit(labelled_sample(slim, known, label_col, SAMPLE_DOCS, SAMPLE_CHARS))
    return score_rows(docs, text_col, lambda: model.scores)
