"""Alignment of two tokenizers over the same texts, by the bytes that their tokens cover.

Texts are encoded in chunks of whole documents. Within a chunk, every token start looks up the other
side's covering token among its ordered starts, in both directions; together these are all overlapping pairs.
A chunk keeps its links as numbers into its own short list of distinct id pairs. Only those lists are
counted and joined across the corpus, so that no table of links is ever shuffled by id.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlake.llm.store import stored

# Texts encoded together, in bytes; a longer text makes a chunk of its own.
CHUNK_BYTES = 1 << 21

_CHUNKS = (
    "chunk long, documents array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, "
    "groups_sha256: string>>, pairs array<long>, uses array<long>, links binary"
)
_TOTALS = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
)


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every id of a byte-level vocabulary, whose entries write each byte as one printable character."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}
    entries = [tokenizer.id_to_token(n) or "" for n in range(tokenizer.get_vocab_size())]
    return [bytes(byte_of[char] for char in entry) for entry in entries]


def piece_tokens(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of every id of a piece vocabulary: U+2581 stands for a space, <0xHH> for a single byte."""
    pieces = [model.id_to_piece(n) for n in range(model.vocab_size())]
    return [
        bytes([int(piece[3:5], 16)]) if model.is_byte(n) else piece.replace("▁", " ").encode()
        for n, piece in enumerate(pieces)
    ]


class _Side:
    """One tokenizer's tokens of a chunk: ids, start and end byte over the whole chunk, first token per text."""

    def __init__(self, encoded: list[np.ndarray], lengths: np.ndarray):
        self.first = np.concatenate(([0], np.cumsum([len(ids) for ids in encoded]))).astype(np.int64)
        self.ids = np.concatenate([np.empty(0, np.int64), *encoded])
        self.ends = np.cumsum(lengths[self.ids])
        self.starts = self.ends - lengths[self.ids]


class TokenAligner:
    """Encodes texts with both tokenizers and relates their tokens."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._a = Tokenizer.from_str(byte_vocabulary)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self._a_bytes, self._b_bytes = byte_level_tokens(self._a), piece_tokens(self._b)
        self._a_lengths = np.array([len(token) for token in self._a_bytes], dtype=np.int64)
        self._b_lengths = np.array([len(token) for token in self._b_bytes], dtype=np.int64)
        # Every id as text, with the sign that follows it inside its side and at the side's end.
        self._a_text = np.array([[f"{n}," for n in range(len(self._a_bytes))], [f"{n}|" for n in range(len(self._a_bytes))]], object)
        self._b_text = np.array([[f"{n}," for n in range(len(self._b_bytes))], [f"{n};" for n in range(len(self._b_bytes))]], object)

    def encode(self, texts: list[str | None]) -> tuple[_Side, _Side]:
        """Tokens of both sides; a text that either side does not give back byte for byte has none.

        Texts are encoded one by one, as a tokenizer's own result takes many times the memory of the ids.
        """
        a, b = [], []
        for text in texts:
            spaced = " " + text if text else ""
            a_ids = self._a.encode_batch_fast([spaced], add_special_tokens=False)[0].ids
            b_ids = self._b.encode(text or "")
            whole = spaced.encode()
            if b"".join(map(self._a_bytes.__getitem__, a_ids)) != whole or b"".join(map(self._b_bytes.__getitem__, b_ids)) != whole:
                a_ids, b_ids = [], []
            a.append(np.array(a_ids, np.int32))
            b.append(np.array(b_ids, np.int32))
        return _Side(a, self._a_lengths), _Side(b, self._b_lengths)

    def groups(self, a: _Side, b: _Side) -> tuple[np.ndarray, list[str]]:
        """Number of groups per text, and the groups written as `a1,a2|b1;a3|b2,b3`.

        A group ends where tokens of both sides end at the same byte.
        """
        a_last, b_last = np.isin(a.ends, b.ends, assume_unique=True), np.isin(b.ends, a.ends, assume_unique=True)
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        a_before = np.concatenate(([0], np.flatnonzero(a_last) + 1))
        b_before = np.concatenate(([0], np.flatnonzero(b_last) + 1))
        written = np.empty(len(a.ids) + len(b.ids), dtype=object)
        written[np.arange(len(a.ids)) + b_before[a_group]] = self._a_text[a_last.astype(np.intp), a.ids]
        written[np.arange(len(b.ids)) + a_before[b_group + 1]] = self._b_text[b_last.astype(np.intp), b.ids]
        bounds = a.first + b.first
        texts = ["".join(written[low:high])[:-1] for low, high in zip(bounds[:-1], bounds[1:], strict=True)]
        totals = np.concatenate(([0], np.cumsum(a_last)))
        return totals[a.first[1:]] - totals[a.first[:-1]], texts


def overlaps(a: _Side, b: _Side) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens that share a byte, as (id of a) << 32 | id of b, and each text's number of pairs found from b.

    First comes one pair per token of a, with the token of b that covers its start; then one per token of
    b that starts inside a token of a. Starts run on from text to text, so no pair crosses two texts.
    """
    over_a = b.ids[np.searchsorted(b.starts, a.starts, side="right") - 1]
    at = np.searchsorted(a.starts, b.starts, side="right") - 1
    inside = a.starts[at] != b.starts
    pairs = [(a.ids << 32) | over_a, (a.ids[at[inside]] << 32) | b.ids[inside]]
    inner = np.concatenate(([0], np.cumsum(inside)))
    return np.concatenate(pairs), inner[b.first[1:]] - inner[b.first[:-1]]


def _packed(links: np.ndarray) -> bytes:
    """Small numbers compressed byte plane by byte plane."""
    return pa.compress(links.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, size: int) -> np.ndarray:
    if not size:
        return np.empty(0, np.uint32)
    planes = np.frombuffer(pa.decompress(packed, decompressed_size=4 * size, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, size).T).view("<u4").ravel()


def _chunks_of(batch: pa.RecordBatch) -> Iterator[tuple[list[int], list[str | None]]]:
    """Ids and texts of a batch, cut into runs of about CHUNK_BYTES."""
    sizes = np.cumsum([len(text or "") for text in batch.column(1).to_pylist()])
    first = 0
    while first < len(sizes):
        before = sizes[first - 1] if first else 0
        last = max(int(np.searchsorted(sizes, before + CHUNK_BYTES, side="right")), first + 1)
        part = batch.slice(first, last - first)
        yield part.column(0).to_pylist(), part.column(1).to_pylist()
        first = last


def _align(vocabularies) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = TokenAligner(*vocabularies.value)
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_ids, texts in _chunks_of(batch):
                a, b = aligner.encode(texts)
                n_groups, groups = aligner.groups(a, b)
                links, from_b = overlaps(a, b)
                pairs, links, uses = np.unique(links, return_inverse=True, return_counts=True)
                by_use = np.argsort(-uses, kind="stable")  # frequent pairs get small numbers, which compress well
                number = np.empty(len(pairs), np.int64)
                number[by_use] = np.arange(len(pairs))
                n_a, n_b = np.diff(a.first), np.diff(b.first)
                documents = [
                    {
                        "doc_id": doc_id, "n_a": n_a[n], "n_b": n_b[n], "n_groups": n_groups[n],
                        "n_links": n_a[n] + from_b[n],
                        "groups_sha256": hashlib.sha256(groups[n].encode()).hexdigest() if n_a[n] else "",
                    }
                    for n, doc_id in enumerate(doc_ids)
                ]
                columns = [[chunk], [documents], [pairs[by_use]], [uses[by_use]], [_packed(number[links])]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(value, kind) for value, kind in zip(columns, _arrow_types(), strict=True)],
                    ["chunk", "documents", "pairs", "uses", "links"],
                )
                chunk += 1

    return run


def _arrow_types() -> list[pa.DataType]:
    counts = [(name, pa.int64()) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
    document = pa.struct([*counts, ("groups_sha256", pa.string())])
    return [pa.int64(), pa.list_(document), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]


def _total_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up, for every document of a chunk, what the corpus-wide counts say about its links."""
    for batch in batches:
        for chunk in batch.to_pylist():
            documents = pd.DataFrame(chunk["documents"])
            n_a, n_links = documents["n_a"].to_numpy(), documents["n_links"].to_numpy()
            links = _unpacked(chunk["links"], int(n_links.sum()))
            a_first = np.concatenate(([0], np.cumsum(n_a)))
            b_first = a_first[-1] + np.concatenate(([0], np.cumsum(n_links - n_a)))
            for name in ("count", "best"):
                of_pair = np.array(chunk[name], dtype=np.int64)
                sums = np.concatenate(([0], np.cumsum(of_pair[links])))
                documents[name] = sums[a_first[1:]] - sums[a_first[:-1]] + sums[b_first[1:]] - sums[b_first[:-1]]
            documents = documents.rename(columns={"best": "n_best", "count": "count_sum"})
            yield pa.RecordBatch.from_pandas(documents[[field.split()[0] for field in _TOTALS.split(", ")]], preserve_index=False)


def aligned_tokens(documents: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in each document (doc_id, text; other columns are ignored).

    `byte_vocabulary` is a file of a byte-level vocabulary (side a), `piece_model` one of a piece model
    (side b), both readable on the driver, which sends them to the tasks. Returns doc_id, the tokens of each
    side (n_a, n_b), groups between common token ends (n_groups) and their digest, overlapping pairs (n_links),
    those whose id pair is the most frequent of its b id in the whole corpus (n_best, ties included), and the sum
    of all links' corpus-wide counts. A text that is null, empty or not given back by either side has zeros and an
    empty digest; a repeated row counts as often as it occurs. A chunk's memory grows with its longest text.
    """
    with open(byte_vocabulary, encoding="utf-8") as vocabulary, open(piece_model, "rb") as model:
        vocabularies = documents.sparkSession.sparkContext.broadcast((vocabulary.read(), model.read()))
    chunks = stored(documents.select("doc_id", "text").mapInArrow(_align(vocabularies), _CHUNKS), "token-links")

    used = chunks.select(F.explode(F.arrays_zip("pairs", "uses")).alias("use")).select("use.pairs", "use.uses")
    counts = stored(used.groupBy("pairs").agg(F.sum("uses").alias("count")), "pair-counts")
    b_id = F.col("pairs").bitwiseAND(0xFFFFFFFF)
    highest = counts.groupBy(b_id.alias("b_id")).agg(F.max("count").alias("highest"))
    judged = counts.withColumn("b_id", b_id).join(highest, "b_id").select(
        "pairs", "count", (F.col("count") == F.col("highest")).cast("long").alias("best")
    )
    of_chunk = (
        chunks.select("chunk", F.posexplode("pairs").alias("number", "pairs"))
        .join(judged, "pairs")
        .groupBy("chunk")
        .agg(F.array_sort(F.collect_list(F.struct("number", "count", "best"))).alias("known"))
        .select("chunk", F.col("known.count").alias("count"), F.col("known.best").alias("best"))
    )
    no_links = F.array().cast("array<long>")
    joined = chunks.select("chunk", "documents", "links").join(of_chunk, "chunk", "left").select(
        "documents", "links", F.coalesce("count", no_links).alias("count"), F.coalesce("best", no_links).alias("best")
    )
    return joined.mapInArrow(_total_links, _TOTALS)


def token_groups(documents: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """The aligned groups of each document as text: (doc_id, groups), written as `a1,a2|b1;a3|b2,b3`."""
    with open(byte_vocabulary, encoding="utf-8") as vocabulary, open(piece_model, "rb") as model:
        vocabularies = documents.sparkSession.sparkContext.broadcast((vocabulary.read(), model.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = TokenAligner(*vocabularies.value)
        for batch in batches:
            for doc_ids, texts in _chunks_of(batch):
                groups = aligner.groups(*aligner.encode(texts))[1]
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(groups)], ["doc_id", "groups"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, groups string")
