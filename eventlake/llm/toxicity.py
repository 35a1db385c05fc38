"""Toxicity scores from compression: words that a toxic dictionary shortens more than an ordinary one.

The ordinary Zstandard dictionary is trained on ordinary text; the toxic one also holds the words and word
beginnings most typical of toxic text. Every word is compressed with both, and the words that the toxic one shortens
by one byte, two and so on are counted in overlapping windows of a text. The fullest windows count, so that a toxic
passage is found in a text of any length. A logistic curve fitted to labelled texts turns the counts into a
probability; it is fitted to joined texts as well, so that long ordinary texts do not score high by their length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = re.compile(r"\w\S{0,47}")  # compressed at once: a word, or a piece of a very long one
WINDOW_WORDS = 120
REMEMBERED = 1 << 18  # words whose saving a task keeps
SAVINGS = range(1, 9)  # bytes from which words are counted
JOINED = 4  # texts joined to one for the curve
AKIN = 100  # set apart the savings of words like a typical one
COMMON_PART = 512  # bytes of the ordinary dictionary
FIRST_LETTERS = 3  # by which a word begins like a typical one
TYPICAL_DOCUMENTS = 5, 0.01  # toxic texts, and share of them, that must hold a word that is typical of them
SAMPLE_DOCUMENTS = 3000  # labelled documents of each class that training reads at most

# Two bytes for each byte of text, so that a match of a few letters saves more than it costs to write.
_CODES = np.random.default_rng(7).permutation(1 << 16)[:256].astype(np.uint16)


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the logistic curve; small enough to ship with each task."""

    toxic: bytes
    ordinary: bytes
    akin: re.Pattern[str]
    slopes: tuple[float, ...]
    offset: float

    def scorer(self) -> Callable[[pa.Array], np.ndarray]:
        saving = _saving(self.toxic, self.ordinary, self.akin)

        def scores(column: pa.Array) -> np.ndarray:
            fullest = np.array([_fullest_windows(_savings(text.as_py(), saving)) for text in column])
            logits = fullest.reshape(-1, len(self.slopes)) @ np.array(self.slopes) + self.offset
            return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))

        return scores


def _wide(text: str) -> bytes:
    return _CODES[np.frombuffer(text.encode(), np.uint8)].tobytes()


def _saving(toxic: bytes, ordinary: bytes, akin: re.Pattern[str]) -> Callable[[str], int]:
    """How many bytes shorter a word becomes with the toxic dictionary; `AKIN` more if the word matches `akin`."""
    by_toxic, by_ordinary = (
        zstandard.ZstdCompressor(
            level=5,
            dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            write_content_size=False,
            write_dict_id=False,
        ).compress
        for content in (toxic, ordinary)
    )

    @lru_cache(REMEMBERED)
    def compared(word: str) -> int:
        data = _wide(f" {word} ")
        return max(len(by_ordinary(data)) - len(by_toxic(data)), 0) + AKIN * (akin.search(word) is not None)

    return compared


def _savings(text: str | None, saving: Callable[[str], int]) -> np.ndarray:
    return np.fromiter(map(saving, PIECE.findall((text or "").lower())), np.int64)


def _fullest_windows(savings: np.ndarray) -> np.ndarray:
    """How many words of the fullest window save as much as each of `SAVINGS`, first among those akin to a typical
    word, and the text's length, all as logarithms."""
    most = []
    for words in (np.flatnonzero(savings > AKIN), np.flatnonzero((savings > 0) & (savings < AKIN))):
        for least in SAVINGS:
            words = words[savings[words] % AKIN >= least]
            ends = np.searchsorted(words, words + WINDOW_WORDS)
            most.append(int((ends - np.arange(len(words))).max(initial=0)))
    return np.log1p([*most, len(savings) / WINDOW_WORDS])


def _document_counts(texts: list[str]) -> Counter:
    """In how many different texts each word (with a space) occurs, and each beginning that two of its words share.

    Copies with a few edits mostly have the same greatest run of three words and count once.
    """
    different = {}
    for text in texts:
        words = re.findall(r"\w+", text.lower())
        different[max(zip(words, words[1:], words[2:]), default=tuple(words))] = set(words)
    counts: Counter = Counter()
    for words in different.values():
        counts.update(f"{word} " for word in words)
        beginnings = Counter(word[:n] for word in words for n in range(FIRST_LETTERS, min(len(word), 10)))
        counts.update(beginning for beginning, n in beginnings.items() if n > 1)
    counts[""] = len(different)
    return counts


def _typical_words(bad: list[str], good: list[str]) -> list[str]:
    """Words and beginnings that many toxic and few ordinary texts hold, the most telling first."""
    in_bad, in_good = _document_counts(bad), _document_counts(good)
    fewest = max(TYPICAL_DOCUMENTS[0], TYPICAL_DOCUMENTS[1] * in_bad[""])
    odds = {
        word: math.log((n + 0.5) / in_bad[""]) - math.log((in_good[word] + 0.5) / in_good[""])
        for word, n in in_bad.items()
        if word and n >= fewest
    }
    typical: list[str] = []
    for word in sorted(odds, key=lambda word: (-odds[word] * math.sqrt(in_bad[word]), -len(word), word)):
        if odds[word] > 2 and not any(word.startswith(known) or known.startswith(word) for known in typical):
            typical.append(word)
    return typical


def train(texts: list[str], toxic: list[bool]) -> ToxicityModel:
    """Train dictionaries and curve. With one class only, every score is that class's share."""
    bad = [text for text, label in zip(texts, toxic, strict=True) if label]
    good = [text for text, label in zip(texts, toxic, strict=True) if not label]
    if not bad or not good:
        return ToxicityModel(b"\0" * 8, b"\0" * 8, re.compile("(?!)"), (0.0,) * (2 * len(SAVINGS) + 1), 5.0 if bad else -5.0)
    ordinary = _CODES[np.frombuffer(_common_part("\n".join(good).lower().encode()), np.uint8)].tobytes()
    typical = _typical_words(bad, good)
    dictionary = _wide(f" {' '.join(typical)} ") + ordinary
    alike = [f"^{re.escape(word[:FIRST_LETTERS])}" for word in typical] + [re.escape(word.strip()) for word in typical if word[-1] == " "]
    akin = re.compile("|".join(alike) or "(?!)")
    saving = _saving(dictionary, ordinary, akin)
    saved = [_savings(text, saving) for text in texts]
    clean = [savings for savings, label in zip(saved, toxic, strict=True) if not label]
    draws = np.random.default_rng(3).integers(len(clean), size=(len(saved), JOINED - 1))
    joined = [np.concatenate([savings, *(clean[n] for n in others)]) for savings, others in zip(saved, draws, strict=True)]
    fullest = np.array([_fullest_windows(savings) for savings in saved + joined])
    *slopes, offset = _logistic(fullest, np.array([*toxic, *toxic], dtype=float)).tolist()
    return ToxicityModel(dictionary, ordinary, akin, tuple(slopes), offset)


def _common_part(ordinary: bytes) -> bytes:
    """A dictionary trained on pieces from all over the ordinary text."""
    step = max(192, len(ordinary) // 20_000)
    samples = [ordinary[at : at + 192] for at in range(0, len(ordinary), step)]
    try:
        return zstandard.train_dictionary(2 * COMMON_PART, samples).as_bytes()[-COMMON_PART:]
    except zstandard.ZstdError:  # too little text to train on: use it as it is
        return ordinary[:COMMON_PART] or b"\0" * 8


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Slopes and offset of a logistic curve by Newton's method, lightly regularised."""
    design = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (p - y) + 0.1 * weights
        curvature = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(len(weights))
        weights = weights - np.linalg.solve(curvature, gradient)
    return weights


def train_on_labels(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on a bounded sample of labelled documents: documents (doc_id, text), labels (doc_id, toxic 0/1).

    Of each class, the `SAMPLE_DOCUMENTS` rows with the lowest hash of their doc_id are read.
    """
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = [
        labels.where(F.col("toxic") == label).select("doc_id", "toxic").orderBy(*order).limit(SAMPLE_DOCUMENTS)
        for label in (0, 1)
    ]
    sample = (
        documents.where("text is not null").select("doc_id", "text")
        .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
        .toPandas()
        .sort_values(["doc_id", "text"])
    )
    return train(sample["text"].to_list(), (sample["toxic"] == 1).to_list())


def toxicity_scores(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text of `documents` (doc_id, text): doc_id, score (0 to 1). Null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = model.scorer()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores(batch.column(1)), pa.float64())], ["doc_id", "score"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """True for the fold that training never sees: CRC-32 of the id as text, modulo `folds`, is 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))
