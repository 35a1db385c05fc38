"""A small filter of keys, for joins that would otherwise shuffle long texts only to drop most of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SLOT_BITS = 20  # a million numbers of 64 bits each, so the filter takes the same few megabytes at any size of the data


def likely_matches(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The `rows` whose `key` occurs in `wanted`, and a few others; an exact join has to follow.

    Every wanted key sets the bit that its hash picks. The table of bits goes to every task, so rows are dropped where
    they are read. Of the other rows, about one in thirty passes at two million wanted keys; more keys let more pass.
    """
    hashed = F.xxhash64(key)
    slot = F.shiftrightunsigned(hashed, 64 - _SLOT_BITS)
    bit = F.expr(f"shiftleft(1L, cast(xxhash64({key}) & 63 AS int))")
    bits = wanted.groupBy(slot.alias("_slot")).agg(F.bit_or(bit).alias("_bits"))
    found = rows.join(F.broadcast(bits), slot == F.col("_slot"))
    return found.where(F.col("_bits").bitwiseAND(bit) != 0).drop("_slot", "_bits")
