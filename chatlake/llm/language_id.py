"""Language identification by cross-parsing entropy.

For each language a suffix automaton holds labelled text. A document is cut,
from left to right, into the longest phrases that occur in that text; the
language that needs the fewest phrases, weighted by the bits that point to a
phrase, explains the document best.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlake.llm.texts import pieces_from_all_over

# Labelled text that is learned for each language: so many documents, so many characters from all over each.
SAMPLE_DOCS = 128
SAMPLE_CHARS = 400
UNKNOWN = "und"

# Texts are parsed in blocks of so many bytes side by side; a block's end closes a phrase in every language.
_BLOCK = 2048
_DOCS_AT_ONCE = 2000
_LETTER = re.compile(r"[^\W\d_]")


def _suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``; state 0 is the start."""
    steps: list[dict[int, int]] = [{}]
    longest, link, last = [0], [-1], 0
    for byte in text:
        new = len(steps)
        steps.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and byte not in steps[at]:
            steps[at][byte] = new
            at = link[at]
        if at >= 0:
            target = steps[at][byte]
            if longest[target] == longest[at] + 1:
                link[new] = target
            else:
                copy = len(steps)
                steps.append(dict(steps[target]))
                longest.append(longest[at] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while at >= 0 and steps[at].get(byte) == target:
                    steps[at][byte] = copy
                    at = link[at]
        last = new
    return steps


@lru_cache(maxsize=2)
def _tables(samples: tuple[tuple[str, bytes], ...]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Class of each byte, each language's transition table (0: no such phrase) and bits a phrase.

    Class 0 is for bytes that no sample holds. Kept for the next task of the same worker.
    """
    seen = sorted(set(b"".join(text for _, text in samples)))
    classes = np.zeros(256, dtype=np.uint16)
    classes[seen] = np.arange(1, len(seen) + 1)
    tables = []
    for _, text in samples:
        steps = _suffix_automaton(text)
        table = np.zeros((len(steps), len(seen) + 1), dtype=np.int32)
        for state, row in enumerate(steps):
            if row:
                table[state, classes[list(row)]] = list(row.values())
        tables.append(table)
    return classes, tables, np.array([np.log2(len(text) + 2) for _, text in samples])


def _phrases(table: np.ndarray, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Number of phrases in each block; blocks are ordered from long to short."""
    width, flat = table.shape[1], table.ravel()
    count = np.ones(len(starts), dtype=np.int64)
    state = np.zeros(len(starts), dtype=np.int64)
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
    for step, n in enumerate(active):
        symbol = symbols[starts[:n] + step]
        following = flat[state[:n] * width + symbol]
        missed = following == 0
        count[:n] += missed
        state[:n] = np.where(missed, flat[symbol], following)
    return count


def _predict(samples: tuple[tuple[str, bytes], ...]):
    def run(batches):
        classes, tables, bits = _tables(samples)
        names = np.array([name for name, _ in samples] + [UNKNOWN], dtype=object)
        parts = (batch.slice(start, _DOCS_AT_ONCE) for batch in batches for start in range(0, batch.num_rows, _DOCS_AT_ONCE))
        for batch in parts:
            texts = [text or "" for text in batch["text"].to_pylist()]
            lowered = [text.lower().encode(errors="replace") for text in texts]
            sizes = np.array([len(text) for text in lowered], dtype=np.int64)
            blocks = -(-sizes // _BLOCK)
            owner = np.repeat(np.arange(len(sizes)), blocks)
            nth = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            begins = np.repeat(np.cumsum(sizes) - sizes, blocks) + nth * _BLOCK
            lengths = np.minimum(_BLOCK, sizes[owner] - nth * _BLOCK)
            order = np.argsort(-lengths, kind="stable")
            symbols = classes[np.frombuffer(b"".join(lowered), dtype=np.uint8)]
            cost = np.full((len(tables) + 1, len(sizes)), np.inf)
            for k, table in enumerate(tables):
                counts = _phrases(table, symbols, begins[order], lengths[order])
                cost[k] = np.bincount(owner[order], weights=counts, minlength=len(sizes)) * bits[k]
            cost /= np.maximum(sizes, 1)
            best = np.argmin(cost, axis=0)
            known = np.array([bool(_LETTER.search(text)) for text in texts], dtype=bool) & bool(tables)
            ranked = np.sort(cost, axis=0)
            score = np.zeros(len(sizes))
            if len(tables) > 1:
                score[known] = 1 - ranked[0, known] / (ranked[0, known] + ranked[1, known])
            elif tables:
                score[known] = 1.0
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(names[np.where(known, best, len(tables))], pa.string()), pa.array(score)],
                ["id", "lang_pred", "score"],
            )

    return run


def identify_language(
    docs: DataFrame, labelled: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS,
) -> DataFrame:
    """Predict the language of every text, learning from rows where ``labelled`` holds.

    What is learned is bounded: ``sample_docs`` documents of each language,
    chosen by hash, and ``sample_chars`` characters from all over each. Returns ``id``,
    ``lang_pred`` and ``score`` (the share of the runner-up in the two lowest
    costs: 0.5 for a tie, towards 1 for a clear case). Texts that are null or
    have no letter get ``und`` and score 0, as does every text when there is
    nothing to learn from. Ties go to the first language by name. Each row is
    judged by itself, so repeated rows and ids do no harm.
    """
    by_hash = Window.partitionBy("lang").orderBy("rank_key", "part")
    sample = (
        docs.where(labelled & F.col(lang_col).isNotNull() & (F.length(F.trim(text_col)) > 0))
        .select(
            F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("rank_key"),
            pieces_from_all_over(F.col(text_col), sample_chars).alias("part"),
        )
        .withColumn("nth", F.row_number().over(by_hash)).where(F.col("nth") <= sample_docs)
        .groupBy("lang").agg(F.array_join(F.array_sort(F.collect_list("part")), "\n").alias("text"))
    )
    samples = tuple(sorted((row["lang"], row["text"].lower().encode()) for row in sample.collect()))
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _predict(samples), f"id {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double"
    )
