"""Small invented tables for the training-data operators, with odd rows."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id string, kept boolean, n long"


def words(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def documents(spark, texts, start: int = 1, sources=("a", "b"), langs=("en",)):
    """Documents numbered from ``start``, with further columns named like those that operators use themselves."""
    rows = [
        (start + i, text, langs[i % len(langs)], sources[i % len(sources)], len(text or ""), "x", True, 7)
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()
