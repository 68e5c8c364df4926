"""Toxicity by compression distance.

There are two zstandard dictionaries, one of toxic words and one trained on
ordinary text. Toxic words are found by the substrings that toxic documents
share, so that a stem with many endings counts as one. Each word of a document
is a window: if it has such a substring and the toxic dictionary makes it
shorter by a threshold or more, it counts as a hit. Threshold and the curve
from hits to a score are calibrated on labelled documents.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.llm.compression import compressor, fit_probability, labelled_sample, probability, score_rows, train_dictionary

# What is learned from: ordinary and toxic documents, and characters from all over each. Many ordinary ones show
# that what a few toxic documents share is no accident.
SAMPLE_DOCS = (4000, 2000)
SAMPLE_CHARS = 4000
# Most of a toxic document is ordinary. Its toxic part is taken to be the words with a substring of so many
# bytes that at least LEAST_HOLDERS toxic documents hold, and more of them than chance explains.
SUBSTRING_BYTES = range(5, 9)
LEAST_HOLDERS = 3
# Words in a row that an earlier document has are a copied passage.
PASSAGE_WORDS = 5
# Share of word pairs from earlier documents that makes a document a near copy.
MOST_SHARED = 0.3
TOXIC_BYTES, ORDINARY_BYTES = 2048, 32768
THRESHOLDS = range(1, 7)
# Hits are counted in the stretch of so many words that has most, so that a long text doesn't gather them by chance.
STRETCH_WORDS = 200

_WINDOW = 64
_OVERLAP = 16
_SHORTEST_MATCH = 4
_KNOWN_WORDS = 200_000
_DOCS_AT_ONCE = 250
# Blanks in front keep zstandard from storing short windows as they are, and blanks behind let it match them to
# their end: it looks for no match in the last bytes of its input.
_FILL = b" " * 48


def _settings() -> zstandard.ZstdCompressionParameters:
    """Parameters that look for short matches and weigh them by size."""
    return zstandard.ZstdCompressionParameters(
        window_log=16, hash_log=12, chain_log=12, search_log=5, min_match=_SHORTEST_MATCH, target_length=64,
        strategy=zstandard.STRATEGY_BTLAZY2, write_content_size=False, write_checksum=False, write_dict_id=False,
    )


class _Gains(dict):
    """Bytes that the toxic dictionary saves over the ordinary one, by word; worked out once."""

    def __init__(self, toxic: bytes, ordinary: bytes, parts: frozenset[bytes]):
        super().__init__()
        self._toxic, self._ordinary = (compressor(text, _settings(), raw=True) for text in (toxic, ordinary))
        self._parts = parts

    def __missing__(self, word: bytes) -> int:
        gain = max(
            self._gain(b" " + word[start : start + _WINDOW] + b" ")
            for start in range(0, max(1, len(word) - _OVERLAP), _WINDOW - _OVERLAP)
        )
        self[word] = gain
        return gain

    def _gain(self, window: bytes) -> int:
        # Endings that toxic words share with ordinary ones are no gain.
        if not any(window[i : i + size] in self._parts for size in SUBSTRING_BYTES for i in range(len(window) - size + 1)):
            return 0
        return len(self._ordinary.compress(_FILL + window + _FILL)) - len(self._toxic.compress(_FILL + window + _FILL))


def _words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode(errors="replace").split()


def _without_copies(docs: list[list[bytes]]) -> list[list[bytes]]:
    """Documents that share few word pairs with earlier ones; near copies would make their rare words look typical."""
    seen: set[int] = set()
    kept = []
    for doc in docs:
        hashes = (zlib.crc32(word, zlib.crc32(following)) for word, following in zip(doc, doc[1:], strict=False))
        pairs = {value for value in hashes if value % 8 == 0}  # an eighth of them tells enough
        if len(pairs & seen) <= MOST_SHARED * len(pairs):
            kept.append(doc)
        seen |= pairs
    return kept


def _without_passages(docs: list[list[bytes]]) -> list[list[bytes]]:
    """Documents without the passages that earlier ones have, whose words are shared for no reason of their own."""
    seen: set[int] = set()
    kept = []
    for doc in docs:
        passages = [hash(tuple(doc[i : i + PASSAGE_WORDS])) for i in range(len(doc) - PASSAGE_WORDS + 1)]
        copied = bytearray(len(doc))
        for i, passage in enumerate(passages):
            if passage in seen:
                copied[i : i + PASSAGE_WORDS] = b"\1" * PASSAGE_WORDS
        seen.update(passages)
        kept.append([word for word, known in zip(doc, copied, strict=True) if not known])
    return kept


def _substrings(docs: list[list[bytes]], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For parts of ``docs``, the substrings of words as numbers, once for each document, and how often it has them."""
    for start in range(0, len(docs), _DOCS_AT_ONCE):
        texts = [b" " + b" ".join(doc) + b" " for doc in docs[start : start + _DOCS_AT_ONCE]]
        chars = np.frombuffer(b"".join(texts) + b" " * size, np.uint8)
        owners = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
        codes, within = np.zeros(len(owners), np.uint64), np.ones(len(owners), bool)
        for i in range(size):
            codes = codes << np.uint64(8) | chars[i : i + len(owners)]
            if 0 < i < size - 1:
                within &= chars[i : i + len(owners)] != ord(" ")
        codes, owners = codes[within], owners[within]
        order = np.argsort(codes, kind="stable")
        codes, owners = codes[order], owners[order]
        first = np.flatnonzero(np.append(True, (codes[1:] != codes[:-1]) | (owners[1:] != owners[:-1]))[: len(codes)])
        yield codes[first], np.diff(np.append(first, len(codes)))


def _evidence(toxic: np.ndarray, ordinary: np.ndarray, base: float) -> np.ndarray:
    """Log-likelihood ratio for a toxic share above ``base`` among the holders of a substring."""
    share = toxic / (toxic + ordinary)
    ratio = toxic * np.log(share / base) + ordinary * np.log(np.maximum(1 - share, 1e-9) / max(1 - base, 1e-9))
    return np.where(share > base, ratio, 0.0)


def _toxic_substrings(toxic: list[list[bytes]], ordinary: list[list[bytes]], base: float) -> dict[bytes, tuple[float, ...]]:
    """Substrings that toxic documents hold more often than chance explains.

    Documents are counted that hold a substring at all, and those that hold it
    twice: a common stem is rarely repeated by accident. The evidence has to
    outweigh the number of substrings that were tried. It comes with how often
    holders have the substring, the number of ordinary ones, and what it had
    to outweigh.
    """
    found: dict[bytes, tuple[float, ...]] = {}
    for size in SUBSTRING_BYTES:
        parts = list(_substrings(toxic, size))
        tried = []
        for times in (1, 2):
            held = [codes[counts >= times] for codes, counts in parts]
            codes, holders = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            enough = holders >= LEAST_HOLDERS
            tried.append((times, codes[enough], holders[enough], np.zeros(enough.sum())))
        for others, counts in _substrings(ordinary, size):
            for times, codes, _, usual in tried:
                held = others[counts >= times]
                usual += np.searchsorted(held, codes, "right") - np.searchsorted(held, codes, "left")
        for times, codes, holders, usual in tried:
            evidence, needed = _evidence(holders, usual, base), np.log(max(1, len(codes)))
            for i in np.flatnonzero(evidence > needed):
                part = int(codes[i]).to_bytes(size, "big")
                found[part] = max(found.get(part, (0.0,)), (float(evidence[i]), times, float(usual[i]), float(needed)))
    return found


def _toxic_dictionary(toxic: list[list[bytes]], ordinary: list[list[bytes]]) -> tuple[bytes, frozenset[bytes]]:
    """The toxic dictionary and the substrings that its words are there for.

    It has the most common word of each substring, then the next one of each,
    so a language with few toxic documents has its place beside one with many.
    """
    base = len(toxic) / max(1, len(toxic) + len(ordinary))
    found = _toxic_substrings(toxic, ordinary, base)
    places: dict[bytes, list[int]] = {}
    for i, doc in enumerate(toxic):
        for word in doc:
            places.setdefault(word, []).append(i)
    uses = {word: len(set(docs)) for word, docs in places.items()}
    having: dict[bytes, list[bytes]] = {part: [] for part in found}
    for word in sorted(uses, key=lambda word: (-uses[word], word)):
        whole = b" " + word + b" "
        for part in {whole[i : i + size] for size in SUBSTRING_BYTES for i in range(len(whole) - size + 1)} & having.keys():
            having[part].append(word)
    explained: set[bytes] = set()
    chosen: dict[bytes, list[bytes]] = {}
    for part in sorted(found, key=lambda part: (-found[part][0], part)):
        _, times, usual, needed = found[part]
        new = [word for word in having[part] if word not in explained]
        # Other pieces of words that are already there say nothing new.
        left = sum(count >= times for count in Counter(i for word in new for i in places[word]).values())
        if left >= LEAST_HOLDERS and _evidence(left, usual, base) > needed:
            chosen[part] = new
            explained.update(new)
    words = [word for row in zip_longest(*chosen.values()) for word in row if word is not None]
    room = np.searchsorted(np.cumsum([len(word) + 1 for word in words]), TOXIC_BYTES, "right")
    # zstandard finds nothing in the last bytes of a dictionary, so these are no words.
    return b" ".join([b"", *reversed(words[:room]), b"\n" * 8]) if words else b"", frozenset(chosen)


def _most_hits(gains: Iterable[int], threshold: int) -> int:
    """Most words that reach the threshold in any stretch of ``STRETCH_WORDS``."""
    places = [i for i, gain in enumerate(gains) if gain >= threshold]
    most = 0  # the stretch grows with its hits and never has to shrink
    for i, place in enumerate(places):
        if place - places[i - most] < STRETCH_WORDS:
            most += 1
    return most


@dataclass
class ToxicityModel:
    """Dictionaries, threshold and the curve from the number of hits to a score."""

    toxic: bytes
    ordinary: bytes
    parts: frozenset[bytes]
    threshold: int = 3
    curve: tuple[float, float] = (0.0, 0.0)

    @classmethod
    def fit(cls, texts: dict[int, list[str]]) -> ToxicityModel:
        """Learn from texts with label 0 (ordinary) and 1 (toxic)."""
        pool: dict[bytes, bytes] = {}  # equal words are kept once
        words = {label: [[pool.setdefault(word, word) for word in _words(text)] for text in texts[label]] for label in (0, 1)}
        originals = _without_copies(words[1])
        toxic, parts = _toxic_dictionary(_without_passages(originals), words[0])
        model = cls(
            toxic,
            train_dictionary([b" " + b" ".join(doc) + b" " for doc in words[0]], ORDINARY_BYTES, 16, 6),
            parts,
        )
        gains = _Gains(model.toxic, model.ordinary, model.parts)
        docs, labels = words[0] + originals, np.repeat([0, 1], [len(words[0]), len(originals)])
        best = -np.inf
        for threshold in THRESHOLDS:
            hits = np.array([_most_hits(map(gains.__getitem__, doc), threshold) for doc in docs])
            curve = fit_probability(np.log1p(hits), labels)
            chance = probability(curve[0] + curve[1] * np.log1p(hits))
            fit = float(np.log(np.where(labels == 1, chance, 1 - chance)).sum())
            if fit > best:
                best, model.threshold, model.curve = fit, threshold, curve
        return model

    @property
    def tells_apart(self) -> bool:
        """Whether more hits mean a higher score; otherwise all texts have the same one."""
        return self.curve[1] > 0

    def scorer(self) -> Callable[[Iterable[str | None]], np.ndarray]:
        """Function from texts to scores, which remembers the gains of words it has seen."""
        gains = _Gains(self.toxic, self.ordinary, self.parts)

        def hits(text: str | None) -> int:
            if len(gains) > _KNOWN_WORDS:
                gains.clear()
            return _most_hits(map(gains.__getitem__, _words(text)), self.threshold)

        return lambda texts: probability(self.curve[0] + self.curve[1] * np.log1p(np.array([hits(text) for text in texts], dtype=float)))


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """What the labelled documents teach; see ``score_toxicity``."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col))
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return ToxicityModel.fit(labelled_sample(slim, known, label_col, SAMPLE_DOCS, SAMPLE_CHARS))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """Score every whole text for toxicity, from 0 to 1 (likely toxic).

    ``labels`` has ``id_col`` and ``label_col`` (1: toxic, 0: ordinary) of the
    documents to learn from; what is learned is bounded by ``SAMPLE_DOCS`` and
    ``SAMPLE_CHARS``. Returns ``document`` (the input row as a struct) and
    ``score``. Null and empty texts score like any text without hits. With
    labels of one kind or none, every text gets the same score. Each row is
    judged by itself, so repeated rows and ids do no harm.
    """
    return score_rows(docs, text_col, learn_toxicity(docs, labels, id_col, text_col, label_col).scorer)
