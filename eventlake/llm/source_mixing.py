"""Mix the sources of a corpus to target weights.

The documents of a source stand end to end and are cut into blocks of equal length. Each source gets
as many slots as its target has blocks, dealt to output shards by a multinomial draw. Slot numbers run
through the source's blocks in a pseudorandom order, again from the start when all are used, so that no
block is taken twice before every other one is taken once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.store import stored
from eventlake.llm.text_bytes import text_slices, word_bounds

BLOCK_WORDS = 64
SHARD_SLOTS = 16_384
CHUNKS = 1024  # parts of a source whose documents are laid end to end separately
WEIGHTS = (3, 1, 2)
SHARE = 1.5  # words of the mix per word of the corpus
MOST_REPEATS = 2
# Slot numbers multiplied by a prime that does not divide the number of blocks visit all blocks.
_STEPS = (1_000_000_007, 1_000_000_009, 1_000_000_021, 1_000_000_033)


def sized(documents: DataFrame) -> DataFrame:
    """doc_id, source and size (words) of each document; a null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.diff(word_bounds(data, offsets)[2]) for _, data, offsets in text_slices(batch.column(2))]
            sizes = pa.array(np.concatenate(counts) if counts else np.empty(0, np.int64), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), sizes], ["doc_id", "source", "size"])

    columns = F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), F.col("text").cast("string").alias("text")
    return documents.select(*columns).mapInArrow(run, "doc_id long, source string, size long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """Words to take of each source: source, source_size, target.

    Sources, in code point order with null last, take `weights` in turn and divide `share` times all
    words by them. No target exceeds `most` times its source; what is cut off goes to the others by
    weight. The windows run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = totals.withColumn("weight", F.element_at(F.array(*[F.lit(w) for w in weights]), (turn % len(weights) + 1).cast("int")))
    # In order of the level at which a source is full, those before the first one with room are full; its
    # level holds for all others. Levels further on count sources as full that are not, and so are lower.
    limit = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    budget = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    level = (budget - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levels = weighted.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") < limit)
    final = F.max(F.when(F.col("open"), F.col("level"))).over(Window.partitionBy())
    return levels.select("source", "source_size", F.least(limit, F.coalesce(final * F.col("weight"), limit)).alias("target"))


def _laid_out(sizes: DataFrame) -> DataFrame:
    """Add `start`, each document's first word in its source laid end to end in a pseudorandom order."""
    chunked = sizes.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(CHUNKS)))
    chunks = chunked.groupBy("source", "chunk").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    begins = stored(
        chunks.select("source", "chunk", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("begin")), "chunk-starts"
    )
    inside = Window.partitionBy("source", "chunk").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = chunked.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    same = placed["source"].eqNullSafe(begins["source"]) & (placed["chunk"] == begins["chunk"])
    return placed.join(begins, same).select(
        "doc_id", placed["source"], "size", (F.col("begin") + F.col("inside")).alias("start")
    )


def _draw(seed: int):
    """Deal each source's slots to the output shards: one row per source and shard with slots."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                generator = np.random.default_rng([seed, row.number & 0xFFFFFFFF, row.number >> 32 & 0xFFFFFFFF])
                counts = generator.multinomial(row.slots, np.full(row.shards, 1 / row.shards))
                yield pd.DataFrame(
                    {"number": row.number, "blocks": row.blocks, "shard": np.arange(row.shards), "slots": counts, "first": np.cumsum(counts) - counts}
                )[counts > 0]

    return run


def _permuted(slot: Column, blocks: Column, step: Column, shift: Column) -> Column:
    """(slot * step + shift) modulo blocks, multiplied in two halves so that up to 2^46 blocks fit 64 bits."""
    high, low = F.shiftright(step, 16), step.bitwiseAND(F.lit(0xFFFF))
    return F.pmod(F.pmod(F.pmod(slot * high, blocks) * 65536 + slot * low, blocks) + shift, blocks)


def block_uses(targets: DataFrame, seed: int = 0) -> DataFrame:
    """How often the mix takes each block: number (hash of the source), block, uses.

    Another `seed` takes other blocks, in the same numbers.
    """
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    # Blocks hold BLOCK_WORDS words but for a source's last; no block is used more than MOST_REPEATS times.
    slots = F.least(F.round(F.col("target") / F.col("source_size") * blocks), MOST_REPEATS * blocks).cast("long")
    total = F.sum("slots").over(Window.partitionBy())
    asked = (
        targets.where("source_size > 0")
        .select(_number(), blocks.cast("long").alias("blocks"), slots.alias("slots"))
        .withColumn("shards", F.greatest(F.ceil(total / SHARD_SLOTS), F.lit(1)).cast("long"))
    )
    draws = asked.mapInPandas(_draw(seed), "number long, blocks long, shard long, slots long, first long")
    order = F.xxhash64("number", F.lit(seed))
    # All four primes together exceed any number of blocks, so at least one is left.
    steps = F.filter(F.array(*[F.lit(step) for step in _STEPS]), lambda step: F.col("blocks") % step != 0)
    draws = draws.withColumn("step", F.element_at(steps, (F.pmod(order, F.size(steps)) + 1).cast("int"))).withColumn(
        "shift", F.pmod(order, "blocks")
    )
    slot = draws.repartition("number", "shard").select(
        "number", "blocks", "step", "shift", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("slots") - 1)).alias("slot")
    )
    place = _permuted(F.pmod("slot", "blocks"), F.col("blocks"), F.col("step"), F.col("shift"))
    return slot.select("number", place.alias("block")).groupBy("number", "block").agg(F.count(F.lit(1)).alias("uses"))


def _number():
    """A source as a number; null is a source of its own."""
    return F.xxhash64(F.col("source").isNull(), "source").alias("number")


def mixed_spans(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Word ranges that the mix takes: doc_id, source, size, start, first_word, n_words, uses.

    `sizes` and `targets` are stored tables of `sized` and `source_targets`. Documents that share no
    chosen block have no row.
    """
    laid = _laid_out(sizes.where("size > 0"))
    end = F.col("start") + F.col("size")
    pieces = laid.withColumn("number", _number()).withColumn(
        "block", F.explode(F.expr(f"sequence(start div {BLOCK_WORDS}, (start + size - 1) div {BLOCK_WORDS})"))
    )
    begin = F.greatest("start", F.col("block") * BLOCK_WORDS)
    return pieces.join(stored(block_uses(targets, seed), "block-uses"), ["number", "block"]).select(
        "doc_id", "source", "size", "start", (begin - F.col("start")).alias("first_word"),
        (F.least(end, (F.col("block") + 1) * BLOCK_WORDS) - begin).alias("n_words"), "uses",
    )


def taken_words(documents: DataFrame, seed: int = 0) -> DataFrame:
    """What the mix takes of each document: doc_id, size, source_size, target (its source's), taken.

    Repeated words count each time. Rows are told apart by their place in the source, so repeated rows
    each have a share of their own.
    """
    sizes = stored(sized(documents), "sizes")
    targets = stored(source_targets(sizes), "targets")
    taken = mixed_spans(sizes, targets, seed).groupBy("doc_id", "source", "size", "start").agg(F.sum(F.col("n_words") * F.col("uses")).alias("taken"))
    laid = _laid_out(sizes.where("size > 0")).select("doc_id", "source", "size", "start", F.lit(0).cast("long").alias("taken"))
    each = laid.unionByName(taken).groupBy("doc_id", "source", "size", "start").agg(F.sum("taken").alias("taken")).drop("start")
    empty = sizes.where("size = 0").select("doc_id", "source", "size", F.lit(0).cast("long").alias("taken"))
    rows = each.unionByName(empty)
    return rows.join(targets, rows["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def _cut(schema: list[str]):
    """Replace each text by the words its spans take: one row for each time words are used."""
    text_at = schema.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(len(schema)).to_pylist()
            rows, texts = [], []
            for first, data, offsets in text_slices(batch.column(text_at)):
                starts, _, words = word_bounds(data, offsets)
                for i in range(len(offsets) - 1):
                    begins = np.append(starts[words[i] : words[i + 1]], offsets[i + 1])
                    own = sorted((s["first_word"], s["n_words"], s["uses"]) for s in spans[first + i])
                    for use in range(1, MOST_REPEATS + 1):
                        parts = [data[begins[a] : begins[min(a + n, len(begins) - 1)]].tobytes() for a, n, uses in own if uses >= use and a < len(begins) - 1]
                        if parts:
                            rows.append(first + i)
                            texts.append(b"".join(parts))
            chosen = pa.RecordBatch.from_arrays(batch.columns[: len(schema)], schema).take(pa.array(rows, pa.int64()))
            columns = list(chosen.columns)
            columns[text_at] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(columns, schema)

    return run


def mixed_documents(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself, with the columns of `documents` (doc_id, source and text among them).

    A document has one row with the words that the mix takes at least once, and another with those that
    it takes twice; one that the mix leaves out has none. doc_id must be unique: of rows that repeat
    one, each gets the spans of the first. Rows without doc_id are left out.
    """
    sizes = stored(sized(documents.where("doc_id is not null")), "sizes")
    spans = (
        mixed_spans(sizes, stored(source_targets(sizes), "targets"), seed)
        .groupBy("doc_id", "start")
        .agg(F.collect_list(F.struct("first_word", "n_words", "uses")).alias("spans"))
        .groupBy("doc_id")
        .agg(F.min_by("spans", "start").alias("_spans"))
    )
    columns = documents.columns
    joined = documents.join(spans, "doc_id").select(*columns, "_spans")
    return joined.mapInArrow(_cut(columns), documents.schema)
