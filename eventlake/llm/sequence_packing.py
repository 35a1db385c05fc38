"""Pack documents into training sequences of several permitted lengths by best fit.

Each task packs the pieces of one window after another, largest first: a piece goes where it leaves
least room. If it fits nowhere, a sequence is opened with the length that costs least for each word it
can still receive. At the end every sequence shrinks to the smallest permitted length that holds it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.text_bytes import text_slices, word_bounds

LENGTHS = (256, 512, 1024, 2048)
WINDOW_WORDS = 1 << 21  # words packed together, which bounds a task's memory


def cost(length: int) -> float:
    """Relative cost of a training step on one sequence: linear layers plus attention."""
    return length + length**2 / 8192


def best_fit(sizes: Sequence[int], lengths: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Assign pieces to sequences: for each piece its sequence and offset, and each sequence's final length.

    No size may exceed the greatest length. Pieces are placed in falling order of size, ties in the
    given order.
    """
    lengths = sorted(lengths)
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    bins, offsets = [0] * len(sizes), [0] * len(sizes)
    used: list[int] = []
    by_room: dict[int, list[int]] = {}  # open sequences by the room they have left
    rooms: list[int] = []
    remaining = sum(sizes)
    for piece in order:
        size = sizes[piece]
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            chosen = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
        else:
            room = min(lengths[bisect_left(lengths, size) :], key=lambda length: cost(length) / min(length, remaining) if remaining else length)
            chosen = len(used)
            used.append(0)
        bins[piece], offsets[piece] = chosen, used[chosen]
        used[chosen] += size
        remaining -= size
        if room > size:
            if room - size not in by_room:
                insort(rooms, room - size)
            by_room.setdefault(room - size, []).append(chosen)
    return bins, offsets, [lengths[bisect_left(lengths, total)] for total in used]


_SCHEMA = (
    "sequence_id long, sequence_length int, place int, doc_id long, first_word long, n_words int, text string"
)
_NAMES = [field.split()[0] for field in _SCHEMA.split(", ")]


def _packed(pieces: list[tuple], lengths: Sequence[int], first_id: int) -> tuple[pa.RecordBatch, int]:
    bins, offsets, final = best_fit([piece[2] for piece in pieces], lengths)
    order = sorted(range(len(pieces)), key=lambda i: (bins[i], offsets[i]))
    columns = [
        pa.array([first_id + bins[i] for i in order], pa.int64()),
        pa.array([final[bins[i]] for i in order], pa.int32()),
        pa.array([offsets[i] for i in order], pa.int32()),
        pa.array([pieces[i][0] for i in order], pa.int64()),
        pa.array([pieces[i][1] for i in order], pa.int64()),
        pa.array([pieces[i][2] for i in order], pa.int32()),
        pa.array([pieces[i][3] for i in order], pa.binary()).cast(pa.string()),
    ]
    return pa.RecordBatch.from_arrays(columns, _NAMES), first_id + len(final)


def packed_sequences(documents: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Pack documents (doc_id, text) into sequences of at most ``max(lengths)`` words.

    A longer document is cut into pieces of that many words. Returns one row per piece: sequence_id,
    sequence_length (one of `lengths`), place (words before it in the sequence), doc_id, first_word
    (its place in the document), n_words and text. The texts of a document's pieces, in order, are the
    document. Documents without a word fill no sequence and have no row; repeated rows are packed
    each. There is no shuffle: a sequence holds documents of one input partition.
    """
    most = max(lengths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        next_id = (context.partitionId() if context else 0) << 33
        pieces: list[tuple] = []
        waiting = 0
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, data, offsets in text_slices(batch.column(1)):
                starts, _, first_word = word_bounds(data, offsets)
                for row in np.flatnonzero(np.diff(first_word)):
                    begin, end = int(first_word[row]), int(first_word[row + 1])
                    cuts = [int(offsets[row]), *starts[begin + most : end : most].tolist(), int(offsets[row + 1])]
                    for n in range(len(cuts) - 1):
                        words = min(most, end - begin - n * most)
                        pieces.append((ids[first + row], n * most, words, data[cuts[n] : cuts[n + 1]].tobytes()))
                        waiting += words
                        if waiting >= WINDOW_WORDS:
                            packed, next_id = _packed(pieces, lengths, next_id)
                            yield packed
                            pieces, waiting = [], 0
        if pieces:
            yield _packed(pieces, lengths, next_id)[0]

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, _SCHEMA)
