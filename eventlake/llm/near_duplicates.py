"""Near-duplicate texts: MinHash with banding finds candidates, full shingle sets confirm the links.

Texts with equal shingle sets form one class and are compared once. In every band bucket the classes
are first compared with one pivot, which connects a group of copies without comparing all its pairs.
Where a bucket still holds several components afterwards, the classes outside the pivot's component
are compared with all others there, in blocks of bounded size, so that no link inside a bucket is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.components import connected_components
from eventlake.llm.key_filter import likely_matches
from eventlake.llm.store import stored
from eventlake.llm.text_bytes import BYTE_CODES, SpanHashes, lower_ascii, mixed, text_slices, word_bounds

# 32 bands of 5 minima: a pair at similarity 0.8 shares no band with a probability of 3 in a million.
BANDS, ROWS = 32, 5

_draws = np.random.default_rng(20240229)
_FACTORS = (_draws.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1))[:, None]
_SHIFTS = _draws.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)[:, None]

# Blocks of the exhaustive comparison: classes outside the pivot's component against any classes.
_FEW, _MANY = 128, 512


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text, A-Z in lower case.

    A text with fewer than `words` words has its whole word sequence as its one shingle; a null text
    or one without words has none.
    """
    for _, data, offsets in text_slices(column):
        lower = lower_ascii(data)
        starts, ends, first = word_bounds(lower, offsets)
        sequence = SpanHashes(SpanHashes(BYTE_CODES[lower]).of(starts, ends))
        windows = np.arange(max(len(starts) - words + 1, 0))
        shingles = sequence.of(windows, windows + words)
        for begin, end in zip(first[:-1], first[1:], strict=True):
            if end - begin >= words:
                yield np.unique(shingles[begin : end - words + 1])
            elif end > begin:
                yield sequence.of(np.array([begin]), np.array([end]))
            else:
                yield np.empty(0, np.uint64)


def band_hashes(shingles: np.ndarray) -> np.ndarray:
    """One hash per band over its minima; each minimum is taken under a universal hash function of its own."""
    minima = np.full(BANDS * ROWS, np.iinfo(np.uint32).max, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for begin in range(0, len(short), 256):  # the products stay in the processor's cache
        np.minimum(minima, (short[None, begin : begin + 256] * _FACTORS + _SHIFTS).min(axis=1), out=minima)
    hashes = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in minima.reshape(BANDS, ROWS).T:
        hashes = mixed(hashes ^ row.astype(np.uint64)) + np.uint64(1)
    return hashes


def _set_key(shingles: np.ndarray) -> tuple[int, int]:
    """Two 64-bit numbers that identify a shingle set; the first is odd so that no set has key 0."""
    return (int(mixed(shingles).sum(dtype=np.uint64)) | 1, int(mixed(~shingles).sum(dtype=np.uint64)))


def _signed(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, dtype=np.uint64).view(np.int64))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in arrays]))).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def _fingerprint(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, checks, bands = [], [], [], []
            for shingles in shingle_sets(batch.column(1), words):
                sizes.append(len(shingles))
                node, check = _set_key(shingles)
                nodes.append(node)
                checks.append(check)
                bands.append(band_hashes(shingles) if len(shingles) else np.empty(0, np.uint64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), _signed(nodes), _signed(checks), _lists(bands)],
                ["doc_id", "n_shingles", "node", "check", "bands"],
            )

    return run


def _full_sets(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(0), words))
            yield pa.RecordBatch.from_arrays(
                [_signed([_set_key(s)[0] for s in sets]), _lists(sets)], ["node", "shingles"]
            )

    return run


def _similar(percent: int):
    """True where the sets in columns `shingles` and `others` reach the Jaccard similarity."""
    both = F.size(F.array_intersect("shingles", "others"))
    return 100 * both >= percent * (F.size("shingles") + F.size("others") - both)


def _links_in_block(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Pairs of components linked by the outsiders of a bucket and the other classes in one block."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        found = set()
        others = block[~block["outside"]]
        flat = np.concatenate(others["shingles"].to_list()) if len(others) else np.empty(0, np.int64)
        sizes = others["shingles"].map(len).to_numpy(dtype=np.int64)
        firsts = np.concatenate(([0], np.cumsum(sizes)[:-1])).astype(np.int64) if len(sizes) else sizes
        labels = others["label"].to_numpy()
        for label, shingles in block.loc[block["outside"], ["label", "shingles"]].itertuples(index=False):
            if not len(flat):
                break
            own = np.sort(shingles)
            at = np.minimum(np.searchsorted(own, flat), len(own) - 1)
            both = np.add.reduceat((own[at] == flat).astype(np.int64), firsts)
            close = (100 * both >= percent * (len(own) + sizes - both)) & (labels != label)
            found.update((label, other) for other in np.unique(labels[close]))
        return pd.DataFrame(sorted(found), columns=["a", "b"], dtype="int64")

    return run


def _links_outside_pivots(members: DataFrame, pivots: DataFrame, labels: DataFrame, sets: DataFrame, percent: int):
    """Pairs of components that share a link which no pivot has shown, from buckets that hold several of them."""
    labelled = stored(
        members.join(labels, "node", "left").select("bucket", "node", F.coalesce("label", "node").alias("label")),
        "bucket-labels",
    )
    mains = stored(
        pivots.join(labels, F.col("pivot") == F.col("node"), "left").select(
            "bucket", "pivot", F.coalesce("label", "pivot").alias("main")
        ),
        "bucket-mains",
    )
    # A bucket matters if, beside its pivot, it holds an outsider and a class of another component.
    rest = labelled.join(mains, "bucket").where("node <> pivot").withColumn("outside", F.expr("label <> main"))
    open_buckets = stored(
        rest.groupBy("bucket")
        .agg(
            F.sum(F.col("outside").cast("long")).alias("outsiders"),
            F.count(F.lit(1)).alias("size"),
            F.min("label").alias("least"),
            F.max("label").alias("most"),
            F.bit_xor(F.xxhash64("node")).alias("members"),
        )
        .where("outsiders > 0 and least <> most")
        .dropDuplicates(["members", "size"])  # several bands often bring the same classes together
        .select("bucket", F.ceil(F.col("outsiders") / _FEW).alias("rows"), F.ceil(F.col("size") / _MANY).alias("columns")),
        "open-buckets",
    )
    placed = rest.join(open_buckets, "bucket").join(sets, "node")
    spot = F.xxhash64("node", "bucket")
    every = placed.withColumn("column", F.pmod(spot, "columns")).withColumn(
        "row", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1))
    )
    outsiders = placed.where("outside").withColumn("row", F.pmod(spot, "rows")).withColumn(
        "column", F.explode(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1))
    )
    columns = ["bucket", "row", "column", "label", "shingles"]
    blocks = every.select(*columns, F.lit(False).alias("outside")).unionByName(
        outsiders.select(*columns, F.lit(True).alias("outside"))
    )
    return blocks.groupBy("bucket", "row", "column").applyInPandas(_links_in_block(percent), "a long, b long")


def candidate_texts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """The rows of `texts` whose doc_id occurs in `candidates`; most others are dropped before texts are shuffled.

    This is an inner join, as Spark would move a semi-join below the filter and shuffle every text.
    """
    wanted = candidates.select("doc_id").distinct()
    return likely_matches(texts, wanted, "doc_id").join(wanted, "doc_id")


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets are linked by a Jaccard similarity of `percent` or more.

    Returns one row per document: doc_id, n_shingles, component_id (the smallest doc_id it can reach
    over links, its own included) and kept (whether it is that document). A text without words is
    linked with nothing. Rows that repeat a doc_id are each judged by their own text. A row without
    a doc_id neither joins a group nor leads one: its component_id is null and it is kept.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = stored(
        texts.mapInArrow(
            _fingerprint(words), "doc_id long, n_shingles long, node long, `check` long, bands array<long>"
        ),
        "fingerprints",
    )
    named = prints.where("n_shingles > 0 and doc_id is not null")
    classes = stored(
        named.groupBy("node", "check").agg(F.min(F.struct("doc_id", "bands")).alias("first")).select(
            "node", "first.doc_id", "first.bands"
        ),
        "classes",
    )
    banded = classes.select("node", "doc_id", F.explode("bands").alias("bucket"))
    shared = stored(banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "buckets")
    members = stored(likely_matches(banded, shared, "bucket").join(shared, "bucket"), "bucket-members")

    # The pivot is the class that shares most buckets with most others, as the original of a group does.
    weights = stored(members.groupBy("node").agg(F.sum("size").alias("weight"), F.min("doc_id").alias("doc_id")), "weights")
    pivots = stored(
        members.select("bucket", "node").join(weights, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("weight", "node")).alias("best"))
        .select("bucket", F.col("best.node").alias("pivot")),
        "pivots",
    )
    pairs = members.join(pivots, "bucket").where("node <> pivot").select("node", "pivot").distinct()
    sets = stored(
        candidate_texts(texts, weights)
        .select("text")
        .mapInArrow(_full_sets(words), "node long, shingles array<long>")
        .dropDuplicates(["node"]),
        "shingle-sets",
    )
    links = stored(
        stored(pairs, "pivot-pairs")
        .join(sets, "node")
        .join(sets.select(F.col("node").alias("pivot"), F.col("shingles").alias("others")), "pivot")
        .where(_similar(percent))
        .select(F.col("node").alias("a"), F.col("pivot").alias("b")),
        "confirmed",
    )
    labels = connected_components(links)
    further = stored(_links_outside_pivots(members.select("bucket", "node"), pivots, labels, sets, percent), "further")
    grouped = classes.select("node", "doc_id").join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )
    if not further.isEmpty():
        joined = connected_components(further).select(F.col("node").alias("label"), F.col("label").alias("whole"))
        grouped = grouped.join(joined, "label", "left").withColumn("label", F.coalesce("whole", "label"))
    leaders = grouped.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    component = stored(
        stored(grouped.select("node", "label"), "class-labels").join(stored(leaders, "leaders"), "label")
        .select("node", "component_id"),
        "class-components",
    )
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    own_component = F.when(F.col("doc_id").isNotNull(), F.coalesce(alone, "component_id"))
    return (
        prints.select("doc_id", "n_shingles", "node")
        .join(component, "node", "left")
        .select(
            "doc_id",
            "n_shingles",
            own_component.alias("component_id"),
            F.coalesce(F.col("doc_id") == own_component, F.lit(True)).alias("kept"),
        )
    )
