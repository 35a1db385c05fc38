"""Remove passages that an earlier document already holds, to the byte.

Strings of a fixed length are ranked by prefix doubling: the rank of a string is the pair of the
ranks of its two halves, at offsets 8, 16, 32 and so on. Spark groups equal ranks, and what is unique
leaves the work after each round:

1. Every string of the given length is represented by the lowest rank among its substrings of half
   that length, so that a dozen neighbouring strings share one row. Ranks met in one document only are
   dropped.
2. Neighbouring strings with the same representative form a run. A document that holds a run after
   another document loses all strings of the run.
3. For a run's first document, single strings may still have begun earlier, inside another run with
   the same representative (beside an edit, or at the edge of a quoted passage). Only such runs are
   unfolded into strings, once each, and ranked over the full length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.store import stored
from eventlake.llm.text_bytes import SpanHashes, mixed, text_slices

_GRAM = 8  # bytes ranked at once, before any pairing


def _gram_ranks(data: np.ndarray) -> np.ndarray:
    """A scrambled 64-bit rank of the 8 bytes that start at each position."""
    if len(data) < _GRAM:
        return np.empty(0, np.uint64)
    data = np.ascontiguousarray(data)
    return mixed(np.ndarray(len(data) - _GRAM + 1, np.dtype("<u8"), data.data, strides=(1,)))


def doubled_ranks(ranks: np.ndarray, length: int) -> np.ndarray:
    """Ranks of the strings of `length` bytes at each position, from those of 8 bytes, by pairing."""
    covered = _GRAM
    while covered < length:
        offset = min(covered, length - covered)
        if len(ranks) <= offset:
            return np.empty(0, np.uint64)
        ranks = mixed(ranks[:-offset] * np.uint64(3) + mixed(ranks[offset:]))
        covered += offset
    return ranks


def _lowest(ranks: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` neighbouring ranks."""
    covered = 1
    while covered < width and len(ranks):
        offset = min(covered, width - covered)
        ranks = np.minimum(ranks[:-offset], ranks[offset:])
        covered += offset
    return ranks


class Runs:
    """Runs of neighbouring strings with the same lowest rank, over texts that stand end to end."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int):
        self.ranks = _gram_ranks(data)
        half = length // 2
        lows = _lowest(doubled_ranks(self.ranks, half), length - half + 1)
        edges = np.zeros(len(lows) + 2, dtype=np.int32)
        long_enough = np.flatnonzero(np.diff(offsets) >= length)
        edges[offsets[long_enough]] += 1
        edges[offsets[long_enough + 1] - length + 1] -= 1
        inside = np.cumsum(edges[:-1]) > 0  # one more than strings, always false at the end
        same = np.zeros(len(lows) + 1, dtype=bool)
        same[1:-1] = (lows[1:] == lows[:-1]) & inside[1:-1] & inside[:-2]
        self.starts = np.flatnonzero(inside & ~same)
        self.ends = np.flatnonzero(inside[:-1] & ~same[1:]) + 1 if len(lows) else self.starts
        self.low = lows[self.starts]
        self.text = np.searchsorted(offsets, self.starts, side="right") - 1
        self.run = SpanHashes(self.ranks).of(self.starts, self.ends + length - _GRAM)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _run_rows(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, data, offsets in text_slices(batch.column(1)):
                runs = Runs(data, offsets, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first + runs.text]), _signed(runs.low), _signed(runs.run)], ["doc_id", "low", "run"]
                )

    return rows


def _string_rows(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Unfold the runs named in the third column into their strings: doc_id, rank."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, data, offsets in text_slices(batch.column(1)):
                runs = Runs(data, offsets, length)
                wanted = batch.column(2)[first : first + len(offsets) - 1].flatten().to_numpy().view(np.uint64)
                chosen = np.flatnonzero(np.isin(runs.run, wanted))
                sizes = runs.ends[chosen] - runs.starts[chosen]
                place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                of_run = np.repeat(chosen, sizes)
                strings = doubled_ranks(runs.ranks, length)[runs.starts[of_run] + place]
                yield pa.RecordBatch.from_arrays([pa.array(ids[first + runs.text[of_run]]), _signed(strings)], ["doc_id", "string"])

    return rows


def _cut(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut the repeated runs (third column) and single strings (fourth) out of each text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for first, data, offsets in text_slices(batch.column(1)):
                runs = Runs(data, offsets, length)
                by_text = np.searchsorted(runs.text, np.arange(len(offsets)))
                whole, single = (_by_text(batch.column(at)[first : first + len(offsets) - 1]) for at in (2, 3))
                strings = doubled_ranks(runs.ranks, length) if any(map(len, single)) else None
                for i in range(len(offsets) - 1):
                    begin, end = offsets[i], offsets[i + 1]
                    gone = np.zeros(end - begin + 1, dtype=np.int32)
                    if len(whole[i]):
                        own = slice(by_text[i], by_text[i + 1])
                        found = np.isin(runs.run[own], whole[i])
                        gone[runs.starts[own][found] - begin] += 1
                        gone[runs.ends[own][found] - 1 + length - begin] -= 1
                    if len(single[i]):
                        at = np.flatnonzero(np.isin(strings[begin : end - length + 1], single[i]))
                        gone[at] += 1
                        gone[at + length] -= 1
                    covered = np.cumsum(gone[:-1]) > 0
                    sizes.append(int(end - begin))
                    removed.append(int(covered.sum()))
                    spans.append(int(np.count_nonzero(covered[1:] & ~covered[:-1]) + covered[:1].sum()))
                    kept.append(data[begin:end][~covered].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return rows


def _by_text(lists: pa.Array) -> list[np.ndarray]:
    """The ranks listed for each text; none for null."""
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.split(lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.cumsum(sizes)[:-1])


def without_repeated_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """Cut every byte covered by a string of `length` bytes that also starts in a document with a smaller doc_id.

    Texts (doc_id, text) are taken as UTF-8 bytes, null as empty. Overlapping strings all count, and
    strings are judged on the input, not on what is left. Returns doc_id, n_bytes, n_removed, n_spans
    (removed stretches) and kept (binary: the remaining bytes, which may split a character). Rows with
    the same doc_id count as one document; a row without doc_id is returned whole and removes nothing.
    `length` is at least 16.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    named = texts.where("doc_id is not null")
    runs = named.mapInArrow(_run_rows(length), "doc_id long, low long, run long")
    shared = stored(
        runs.groupBy("low")
        .agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.min("run").alias("a"), F.max("run").alias("b")
        )
        .where("first < last")
        .select("low", "first", F.expr("a <> b").alias("differs")),
        "shared-ranks",
    )
    met = stored(runs.join(shared, "low").where("differs or doc_id > first").drop("first", "low"), "shared-runs")
    opened = stored(
        met.where("differs").groupBy("run").agg(F.min("doc_id").alias("opened_by")), "opened-runs"
    )
    holders = stored(
        opened.groupBy(F.col("opened_by").alias("doc_id")).agg(F.collect_list("run").alias("runs")), "run-holders"
    )
    strings = stored(
        named.join(holders, "doc_id").mapInArrow(_string_rows(length), "doc_id long, string long"),
        "strings",
    )
    firsts = stored(
        strings.groupBy("string")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first < last")
        .drop("last"),
        "first-strings",
    )
    none = F.lit(None).cast("long")
    repeats = (
        met.where("not differs").select("doc_id", "run", none.alias("string"))
        .unionByName(
            met.where("differs").join(opened, "run").where("doc_id > opened_by").select("doc_id", "run", none.alias("string"))
        )
        .unionByName(strings.join(firsts, "string").where("doc_id > first").select("doc_id", none.alias("run"), "string"))
    )
    by_document = stored(
        repeats.groupBy("doc_id").agg(F.collect_list("run").alias("runs"), F.collect_list("string").alias("strings")), "repeats"
    )
    return texts.join(by_document, "doc_id", "left").select("doc_id", "text", "runs", "strings").mapInArrow(
        _cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )

