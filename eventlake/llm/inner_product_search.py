"""Exact top-k inner products: a ball tree per shard, searched by branch and bound.

Vectors are dealt to shards of bounded size by a hash of their id, queries to blocks. Each query first
searches one shard; the k-th score found there is shared with all other shards, where a tree node whose
upper bound lies below it is skipped.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.store import stored

SHARD_ROWS = 8192
BLOCK_QUERIES = 1024
LEAF_ROWS = 128

_FOUND = "query_id long, vec_id long, score long"


class BallTree:
    """Points split at the median of their widest dimension down to leaves, each with its centre and radius."""

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        self.centres, self.radii, self.spans, self.children = [], [], [], []
        self._grow(points, 0, len(points))
        self.points = points[self.order]
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def _grow(self, points: np.ndarray, begin: int, end: int) -> int:
        own = points[self.order[begin:end]]
        centre = own.mean(axis=0)
        node = len(self.spans)
        self.centres.append(centre)
        self.radii.append(np.sqrt(((own - centre) ** 2).sum(axis=1).max()))
        self.spans.append((begin, end))
        self.children.append(())
        if end - begin > LEAF_ROWS and own.shape[1]:
            middle = (end - begin) // 2
            widest = np.argmax(own.max(axis=0) - own.min(axis=0))
            self.order[begin:end] = self.order[begin:end][np.argpartition(own[:, widest], middle)]
            self.children[node] = (
                self._grow(points, begin, begin + middle),
                self._grow(points, begin + middle, end),
            )
        return node


def search(tree: BallTree, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, k: int):
    """Scores and ids of each query's k best points, ties to smaller ids; -inf where a place is not filled.

    `ids` are the ids of the tree's points in its order. Points that score below a query's floor may be
    left out. Nodes are opened in falling order of their highest bound over all queries.
    """
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    norms = np.sqrt((queries**2).sum(axis=1))
    bounds = queries @ tree.centres.T + norms[:, None] * tree.radii
    bounds += 1e-9 * np.abs(bounds) + 1e-6  # rounding must not hide a point on the bound
    heap = [(-bounds[:, 0].max(), 0)]
    while heap:
        _, node = heapq.heappop(heap)
        alive = np.flatnonzero(bounds[:, node] >= np.maximum(scores[:, -1], floors))
        if not len(alive):
            continue
        if tree.children[node]:
            for child in tree.children[node]:
                heapq.heappush(heap, (-bounds[alive, child].max(), child))
            continue
        begin, end = tree.spans[node]
        products = queries[alive] @ tree.points[begin:end].T
        products[ids[begin:end][None, :] == query_ids[alive][:, None]] = -np.inf
        better = (products >= np.maximum(scores[alive, -1], floors[alive])[:, None]).any(axis=1)
        alive, products = alive[better], products[better]
        all_scores = np.hstack([scores[alive], products])
        all_ids = np.hstack([found[alive], np.broadcast_to(ids[begin:end], products.shape)])
        best = np.lexsort((all_ids, -all_scores), axis=-1)[:, :k]
        scores[alive] = np.take_along_axis(all_scores, best, axis=1)
        found[alive] = np.take_along_axis(all_ids, best, axis=1)
    return scores, found


def _search_shard(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if vectors.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        tree = BallTree(np.stack(vectors["vector"].to_list()).astype(np.float64))
        ids = vectors["vec_id"].to_numpy()[tree.order]
        query_ids = queries["query_id"].to_numpy()
        points = np.stack(queries["query"].to_list()).astype(np.float64)
        scores, found = search(tree, ids, points, query_ids, queries["floor"].to_numpy(), k)
        filled = np.isfinite(scores)
        return pd.DataFrame(
            {"query_id": np.repeat(query_ids, filled.sum(axis=1)), "vec_id": found[filled], "score": scores[filled].astype(np.int64)}
        )

    return run


def quantised(embeddings: DataFrame, factor: int = 256) -> DataFrame:
    """Whole-number vectors: vec_id, vector with floor(factor * x) of each component.

    Rows without an id, with a null vector, or with a null or non-finite component are left out.
    """
    infinite = float("inf")
    valid = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    return embeddings.where(F.col("vec_id").isNotNull() & valid).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(F.lit(float(factor)) * x.cast("double"))).alias("vector"),
    )


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k highest inner products of every query: query_id, rank (from 1), vec_id, score.

    Both tables hold vec_id and vector (array of long). A query is not compared with rows of its own
    id, nor with vectors of another length; ties go to the smaller vec_id. Scores are exact below 2^53.
    """
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    # The length keeps vectors apart that cannot be multiplied.
    dealt = vectors.select(
        "vec_id", "vector", F.size("vector").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard")
    )
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")).select(
        "query_id", "query", F.size("query").alias("length"), F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block")
    )
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    held = dealt.withColumn("block", numbers(blocks))
    keys = ["length", "shard", "block"]

    def searched(some_queries: DataFrame) -> DataFrame:
        return held.groupBy(*keys).cogroup(some_queries.groupBy(*keys)).applyInPandas(_search_shard(k), _FOUND)

    home = F.pmod(F.col("block") + F.lit(1), F.lit(shards))
    first = stored(searched(asked.withColumn("shard", home).withColumn("floor", F.lit(float("-inf")))), "first-shard")
    floors = first.groupBy("query_id").agg(
        F.when(F.count(F.lit(1)) >= k, F.min("score").cast("double")).otherwise(float("-inf")).alias("floor")
    )
    others = (
        asked.join(floors, "query_id", "left")
        .withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
        .withColumn("shard", numbers(shards))
        .where(F.col("shard") != home)
    )
    ranked = first.unionByName(searched(others)).distinct().withColumn(
        "rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    )
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
