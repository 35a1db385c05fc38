"""Texts of an Arrow column as NumPy byte arrays, with word bounds and hashes of many spans at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value scrambled by a bijection, so that all its bits depend on all of the input's."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


def text_slices(column: pa.Array, most_bytes: int = 1 << 19) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about `most_bytes` together.

    Yields the first row's number, the UTF-8 bytes of the run's texts end to end, and the offsets
    where each begins (one more than texts). A null text counts as empty; a text longer than
    `most_bytes` makes a run of its own.
    """
    if column.null_count:
        column = column.fill_null("")
    _, offset_buffer, data_buffer = column.buffers()
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(offset_buffer, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z, other bytes unchanged."""
    return data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word (a run without white space) and each text's first word number.

    The last array has one more entry than texts, so text i owns words ``first[i]:first[i + 1]``.
    """
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~WHITE_SPACE[data]
    new_text = np.zeros(len(data) + 1, dtype=bool)
    new_text[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~new_text[:-1]
    after = np.concatenate((inside[1:], [False])) & ~new_text[1:]
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


class SpanHashes:
    """Hashes of arbitrary spans of a sequence of 64-bit codes, each in constant time.

    Equal spans have equal hashes wherever they stand. Prefix sums of code x base^position are taken
    modulo 2^64; a span's difference is shifted back to position 0 with the inverse of the base.
    """

    _powers = np.ones(1, dtype=np.uint64)
    _inverses = np.ones(1, dtype=np.uint64)

    def __init__(self, codes: np.ndarray):
        if len(SpanHashes._powers) <= len(codes):
            size = 1 << (len(codes) + 1).bit_length()
            for name, base in (("_powers", _BASE), ("_inverses", _BASE_INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(SpanHashes, name, np.cumprod(steps, dtype=np.uint64))
        self._sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * SpanHashes._powers[: len(codes)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * SpanHashes._inverses[starts])
