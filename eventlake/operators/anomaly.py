"""Anomaly scoring of a time series with a robust random cut forest, with per-column attribution.

The series (one row per window, a few measures) is turned into shingles: each row joined with the
rows before it. Every tree of the forest keeps a time-decayed weighted reservoir sample of shingles
(Efraimidis and Spirakis, 2006) and a random cut tree over it (Guha, Mishra, Roy and Schrijvers,
*Robust Random Cut Forest Based Anomaly Detection on Streams*, ICML 2016). A row's score is its
collusive displacement averaged over trees, and each tree credits its score to the measure whose
cut produced it.

Distribution: trees are independent, so the forest is split into tree groups. Each (series, tree
group) is one ``applyInPandas`` task that walks its series in order; the per-group sums are then
averaged over trees with a ``groupBy``. All randomness derives from the seed, the tree and the row
number, so scores do not depend on partitioning, retries or batch boundaries.
"""

from __future__ import annotations

import collections
import heapq
import math
import pickle
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ["trip_count", "passenger_count", "total_amount"]

# The forest's arguments: trees, sample size per tree, decay horizon in rows, shingle length.
DEFAULT_TREES = 100
DEFAULT_SAMPLE = 256
DEFAULT_DECAY = 100_000
DEFAULT_SHINGLE = 24
# Rows scored zero while the forest fills: about two minutes of 2-second windows.
DEFAULT_WARMUP = 60
# Resolution label of the scored statistics: 2 s of replayed time is one hour of trips.
RESOLUTION = "60min"


def shingle(
    rows: DataFrame, cols: Sequence[str], size: int = DEFAULT_SHINGLE, order: str = "window_start", keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``shingle``: the `cols` of the row and the `size`-1 rows before it, oldest first.

    Rows before the first full shingle get null. Preceding rows are earlier rows of the same
    series, so missing windows are skipped, not filled. Also adds ``_idx``, the row's 0-based
    number in its series.

    Rows are numbered in parallel (range partitioning plus per-partition offsets); each row is then
    sent to itself and the `size`-1 rows after it, and every row gathers what it received, so no
    step holds the whole series in one task.
    """
    from eventlake.operators.streams import ordered_positions

    keys = list(keys)
    if keys:
        frame = Window.partitionBy(*keys).orderBy(order)
        numbered = rows.withColumn("_idx", (F.row_number().over(frame) - 1).cast("bigint"))
    else:
        numbered = ordered_positions(rows, order).withColumnRenamed("position", "_idx")
    values = F.array(*[F.col(c).cast("double") for c in cols])
    sent = numbered.select(
        *keys, "_idx", F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("_lag"), values.alias("_values")
    ).select(*keys, (F.col("_idx") + F.col("_lag")).alias("_target"), "_lag", "_values")
    gathered = sent.groupBy(*keys, "_target").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("_lag")).alias("_age"), "_values"))).alias("_parts")
    )
    points = gathered.select(
        *keys,
        F.col("_target").alias("_idx"),
        F.when(F.size("_parts") == size, F.flatten(F.transform("_parts", lambda p: p["_values"]))).alias("shingle"),
    )
    return numbered.join(points, [*keys, "_idx"], "left")


_GOLDEN = 0x9E3779B97F4A7C15
_MIX1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)
_MASK = (1 << 64) - 1


def _finalise(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser on uint64 values."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * _MIX1
        x = (x ^ (x >> np.uint64(27))) * _MIX2
        return x ^ (x >> np.uint64(31))


def _tree_keys(seed: int, series: int, trees: np.ndarray) -> np.ndarray:
    """One 64-bit key per tree, from the seed, the series and the tree number."""
    base = ((seed * _GOLDEN) ^ (series * 0xD1B54A32D192ED03)) & _MASK
    with np.errstate(over="ignore"):
        keys = np.uint64(base) ^ (trees.astype(np.uint64) * np.uint64(_GOLDEN))
    return _finalise(keys)


def _uniforms(keys: np.ndarray, row: int, draws: int, first: int = 0) -> np.ndarray:
    """Uniforms in [0, 1) for every tree key and draws first..first+draws-1 of a row, (trees, draws).

    Counter-based: each value depends only on (tree key, row, draw), so trees can be grouped into
    tasks in any way and still draw the same numbers.
    """
    counters = np.array([((row * 0x2545F4914F6CDD1D) + (first + d) * _GOLDEN) & _MASK for d in range(draws)], dtype=np.uint64)
    x = _finalise(keys[:, None] ^ counters[None, :])
    return (x >> np.uint64(11)).astype(np.float64) * (1.0 / 9007199254740992.0)


class ForestGroup:
    """A group of random cut trees stored as arrays and walked in lockstep.

    Node arrays are indexed [tree, node]. Leaves hold their point in both bounding-box arrays.
    Each tree keeps a time-decayed weighted reservoir of at most `sample` points.
    """

    def __init__(self, tree_ids: Sequence[int], dims: int, sample: int, seed: int, series: int) -> None:
        t, n = len(tree_ids), 2 * sample + 2
        self.tree_ids = np.asarray(tree_ids, dtype=np.int64)
        self.keys = _tree_keys(seed, series, self.tree_ids)
        self.sample, self.seed, self.series = sample, seed, series
        self.lo = np.zeros((t, n, dims))
        self.hi = np.zeros((t, n, dims))
        self.child = np.full((t, n, 2), -1, dtype=np.int64)
        self._rows = np.arange(t)
        self.parent = np.full((t, n), -1, dtype=np.int64)
        self.dim = np.zeros((t, n), dtype=np.int64)
        self.cut = np.zeros((t, n))
        self.count = np.zeros((t, n), dtype=np.int64)
        self.root = np.full(t, -1, dtype=np.int64)
        self.free = [list(range(n - 1, -1, -1)) for _ in range(t)]
        self.leaf_of: list[dict[int, int]] = [{} for _ in range(t)]
        self.reservoir: list[list] = [[] for _ in range(t)]
        self.max_depth = n

    @property
    def left(self) -> np.ndarray:
        """Left children, a view of `child` (kept a view across pickling)."""
        return self.child[:, :, 0]

    @property
    def right(self) -> np.ndarray:
        return self.child[:, :, 1]

    def route(self, point: np.ndarray, row: int, trees: np.ndarray, first_draw: int):
        """Draw cuts for `point` in `trees`: (separating node, cut dim or -1, cut, path, depth)."""
        count = len(trees)
        sep_node = np.full(count, -1, dtype=np.int64)
        sep_dim = np.full(count, -1, dtype=np.int64)
        sep_cut = np.zeros(count)
        path = np.full((count, 64), -1, dtype=np.int64)
        depth = np.zeros(count, dtype=np.int64)
        cur = self.root[trees].copy()
        pos = np.nonzero(cur >= 0)[0]
        level = 0
        draws = _uniforms(self.keys[trees], row, 32, first_draw)
        while pos.size:
            if level >= draws.shape[1]:
                draws = np.concatenate([draws, _uniforms(self.keys[trees], row, 32, first_draw + draws.shape[1])], axis=1)
            t = trees[pos]
            nodes = cur[pos]
            lo = self.lo[t, nodes]
            hi = self.hi[t, nodes]
            ulo = np.minimum(lo, point)
            span = np.maximum(hi, point)
            span -= ulo
            cumulative = np.cumsum(span, axis=1)
            total = cumulative[:, -1]
            r = draws[pos, level] * total
            dim = np.argmax(cumulative > r[:, None], axis=1)
            rows = self._rows[: pos.size]
            cut = ulo[rows, dim] + r - (cumulative[rows, dim] - span[rows, dim])
            separated = (total == 0.0) | (cut < lo[rows, dim]) | (cut >= hi[rows, dim])
            if separated.any():
                done = pos[separated]
                sep_node[done] = nodes[separated]
                sep_dim[done] = np.where(total[separated] == 0.0, -1, dim[separated])
                sep_cut[done] = cut[separated]
                go = ~separated
                pos, nodes, t = pos[go], nodes[go], t[go]
            if pos.size:
                if path.shape[1] <= level:
                    path = np.concatenate([path, np.full_like(path, -1)], axis=1)
                path[pos, level] = nodes
                depth[pos] += 1
                right = point[self.dim[t, nodes]] > self.cut[t, nodes]
                cur[pos] = self.child[t, nodes, right.view(np.int8)]
            level += 1
        return sep_node, sep_dim, sep_cut, path, depth

    def displacement(self, trees, sep_node, sep_dim, path, depth) -> tuple[np.ndarray, np.ndarray]:
        """Collusive displacement of a routed point in each tree, and the dim credited with it.

        At the new leaf the displacement is the size of the subtree it splits off; at each branch
        above, the sibling's size over the size of the side holding the point. Ties go to the
        deepest level.
        """
        t = trees
        node_count = self.count[t, sep_node]
        bottom = np.where(sep_dim >= 0, node_count.astype(float), 0.0)
        levels = int(depth.max(initial=0))
        if levels == 0:
            return bottom, sep_dim.copy()
        parents = path[:, :levels]
        active = np.arange(levels)[None, :] < depth[:, None]
        safe = np.where(active, parents, 0)
        # The side of each branch that holds the point: the next node on the path, or the node
        # the point separated from at the bottom.
        below = np.concatenate([safe[:, 1:], np.zeros((len(t), 1), dtype=safe.dtype)], axis=1)
        last = depth - 1
        below[np.arange(len(t)), np.maximum(last, 0)] = sep_node
        tt = t[:, None]
        left = self.left[tt, safe]
        sibling = np.where(left == below, self.right[tt, safe], left)
        ratio = np.where(active, self.count[tt, sibling] / (self.count[tt, below] + 1), -1.0)
        deepest = levels - 1 - np.argmax(ratio[:, ::-1], axis=1)
        top = ratio[np.arange(len(t)), deepest]
        upper = top > bottom
        best = np.where(upper, top, bottom)
        best_dim = np.where(upper, self.dim[t, safe[np.arange(len(t)), deepest]], sep_dim)
        return best, best_dim

    def _alloc(self, t: int) -> int:
        return self.free[t].pop()

    def insert(self, t: int, key: int, point: np.ndarray, node: int, dim: int, cut: float, path: np.ndarray) -> None:
        ancestors = path[path >= 0]
        if self.root[t] < 0:
            leaf = self._alloc(t)
            self.lo[t, leaf] = point
            self.hi[t, leaf] = point
            self.count[t, leaf] = 1
            self.parent[t, leaf] = -1
            self.left[t, leaf] = self.right[t, leaf] = -1
            self.root[t] = leaf
            self.leaf_of[t][key] = leaf
            return
        if dim < 0:
            self.count[t, node] += 1
            self.count[t, ancestors] += 1
            self.leaf_of[t][key] = node
            return
        leaf, branch = self._alloc(t), self._alloc(t)
        self.lo[t, leaf] = point
        self.hi[t, leaf] = point
        self.count[t, leaf] = 1
        self.left[t, leaf] = self.right[t, leaf] = -1
        if cut < self.lo[t, node, dim]:
            self.left[t, branch], self.right[t, branch] = leaf, node
        else:
            self.left[t, branch], self.right[t, branch] = node, leaf
        self.dim[t, branch], self.cut[t, branch] = dim, cut
        self.count[t, branch] = self.count[t, node] + 1
        self.lo[t, branch] = np.minimum(self.lo[t, node], point)
        self.hi[t, branch] = np.maximum(self.hi[t, node], point)
        above = int(ancestors[-1]) if ancestors.size else -1
        self.parent[t, branch] = above
        self.parent[t, node] = branch
        self.parent[t, leaf] = branch
        if above < 0:
            self.root[t] = branch
        elif self.left[t, above] == node:
            self.left[t, above] = branch
        else:
            self.right[t, above] = branch
        if ancestors.size:
            self.count[t, ancestors] += 1
            self.lo[t, ancestors] = np.minimum(self.lo[t, ancestors], point)
            self.hi[t, ancestors] = np.maximum(self.hi[t, ancestors], point)
        self.leaf_of[t][key] = leaf

    def delete(self, t: int, key: int) -> None:
        leaf = self.leaf_of[t].pop(key)
        if self.count[t, leaf] > 1:
            self.count[t, leaf] -= 1
            node = self.parent[t, leaf]
            while node >= 0:
                self.count[t, node] -= 1
                node = self.parent[t, node]
            return
        above = self.parent[t, leaf]
        self.free[t].append(int(leaf))
        if above < 0:
            self.root[t] = -1
            return
        sibling = self.right[t, above] if self.left[t, above] == leaf else self.left[t, above]
        grand = self.parent[t, above]
        self.parent[t, sibling] = grand
        self.free[t].append(int(above))
        if grand < 0:
            self.root[t] = sibling
        elif self.left[t, grand] == above:
            self.left[t, grand] = sibling
        else:
            self.right[t, grand] = sibling
        node = grand
        while node >= 0:
            self.count[t, node] -= 1
            l, r = self.left[t, node], self.right[t, node]
            self.lo[t, node] = np.minimum(self.lo[t, l], self.lo[t, r])
            self.hi[t, node] = np.maximum(self.hi[t, r], self.hi[t, l])
            node = self.parent[t, node]


# Draw numbers within a row: 0 for the reservoir priority, then one per tree level when routing.
_ROUTE_DRAW = 1


class ForestScorer:
    """Scores one series row by row with a group of trees; picklable, so it can live in stream state.

    `push` takes the measures of the next row, keeps the last `shingle` rows, and scores the row
    once a full shingle exists. Rows are numbered from 0 in series order; the numbering, the seed
    and the tree numbers fix every random draw.
    """

    def __init__(self, trees: Sequence[int], n_measures: int, shingle_size: int, sample: int, decay: float,
                 warmup: int, seed: int, series_seed: int) -> None:
        self.trees = list(trees)
        self.n_measures, self.shingle_size = n_measures, shingle_size
        self.sample, self.decay, self.warmup = sample, decay, warmup
        self.seed, self.series_seed = seed, series_seed
        self.group: ForestGroup | None = None
        self.recent: collections.deque = collections.deque(maxlen=shingle_size)
        self.next_row = 0

    def push(self, measures: Sequence[float | None]) -> tuple[float, np.ndarray]:
        """Score the next row from its measures; zero until a full shingle exists."""
        self.recent.append([np.nan if m is None else float(m) for m in measures])
        row = self.next_row
        self.next_row += 1
        if len(self.recent) < self.shingle_size:
            return 0.0, np.zeros(self.n_measures)
        return self.score_point(row, np.concatenate([np.asarray(r, dtype=float) for r in self.recent]))

    def score_point(self, i: int, raw: np.ndarray) -> tuple[float, np.ndarray]:
        """Score row `i` with shingled point `raw`, then update the trees' samples."""
        credit = np.zeros(self.n_measures)
        point = np.nan_to_num(np.asarray(raw, dtype=float))
        if self.group is None:
            self.group = ForestGroup(self.trees, len(point), self.sample, self.seed, self.series_seed)
        group = self.group
        everyone = np.arange(len(self.trees))
        priority = np.log(np.maximum(_uniforms(group.keys, i, 1)[:, 0], 1e-300)) * math.exp(-i / self.decay)
        # Decide sample membership first; an evicted point leaves its tree before the new one is
        # routed, scored and (when kept) inserted.
        keep = np.zeros(len(self.trees), dtype=bool)
        for t in range(len(self.trees)):
            reservoir = group.reservoir[t]
            p_t = float(priority[t])
            if len(reservoir) < self.sample:
                heapq.heappush(reservoir, (p_t, i))
                keep[t] = True
            elif p_t > reservoir[0][0]:
                _, evicted = heapq.heapreplace(reservoir, (p_t, i))
                group.delete(t, evicted)
                keep[t] = True
        sep_node, sep_dim, sep_cut, path, depth = group.route(point, i, everyone, _ROUTE_DRAW)
        rooted = sep_node >= 0
        score = 0.0
        if i >= self.warmup and rooted.any():
            value, credited = group.displacement(everyone[rooted], sep_node[rooted], sep_dim[rooted], path[rooted], depth[rooted])
            score = float(value.sum())
            np.add.at(credit, credited[credited >= 0] % self.n_measures, value[credited >= 0])
        for t in np.nonzero(keep)[0]:
            group.insert(int(t), i, point, int(sep_node[t]), int(sep_dim[t]), float(sep_cut[t]), path[t, : depth[t]])
        return score, credit


def _score_series(
    points: list,
    trees: Sequence[int],
    n_measures: int,
    sample: int,
    decay: float,
    warmup: int,
    seed: int,
    series_seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sum of scores and of per-measure attributions over `trees` for every row of one series."""
    n = len(points)
    scores = np.zeros(n)
    credit = np.zeros((n, n_measures))
    scorer = ForestScorer(trees, n_measures, 0, sample, decay, warmup, seed, series_seed)
    for i, raw in enumerate(points):
        if raw is not None:
            scores[i], credit[i] = scorer.score_point(i, np.asarray(raw, dtype=float))
    return scores, credit


def stateful_scores(
    stats: DataFrame,
    cols: Sequence[str] = MEASURES,
    order: str = "window_start",
    trees: int = DEFAULT_TREES,
    sample: int = DEFAULT_SAMPLE,
    decay: int = DEFAULT_DECAY,
    shingle_size: int = DEFAULT_SHINGLE,
    warmup: int = DEFAULT_WARMUP,
    seed: int = 7,
    tree_groups: int = 8,
) -> DataFrame:
    """Per-tree-group partial scores of a stream of statistics rows, keeping each group's trees in
    streaming state (``applyInPandasWithState``) so every row is scored once, as in the batch job.

    Rows must arrive in `order` (a statistics stream emits each window once, in order). The output
    holds, per row and tree group, the row, ``_score`` and ``_credit``; summing over groups and
    dividing by `trees` gives ``anomaly_score`` and ``attribution`` (see ``combine_partial_scores``).
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    group_count = max(1, min(tree_groups, trees))
    per_group = [list(range(g, trees, group_count)) for g in range(group_count)]
    spread = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(group_count - 1))).alias("_group"))
    row_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stats.select(order, *cols).schema.fields)
    out_schema = f"{row_schema}, _group int, _score double, _credit array<double>"

    def step(key, frames, state):
        group = int(key[0])
        if state.exists:
            scorer = pickle.loads(state.get[0])
        else:
            scorer = ForestScorer(per_group[group], len(cols), shingle_size, sample, float(decay), warmup, seed, 0)
        batch = pd.concat(list(frames), ignore_index=True).sort_values(order)
        scores, credits = [], []
        for measures in batch[list(cols)].itertuples(index=False, name=None):
            value, credit = scorer.push([None if pd.isna(m) else m for m in measures])
            scores.append(value)
            credits.append(list(credit))
        state.update((pickle.dumps(scorer),))
        out = batch[[order, *cols]].copy()
        out["_group"] = group
        out["_score"] = scores
        out["_credit"] = credits
        yield out

    return spread.groupBy("_group").applyInPandasWithState(
        step, out_schema, "forest binary", "append", GroupStateTimeout.NoTimeout
    )


def combine_partial_scores(partial: DataFrame, cols: Sequence[str] = MEASURES, order: str = "window_start",
                           trees: int = DEFAULT_TREES) -> DataFrame:
    """Mean over trees of per-group partial scores and attributions, one row per `order` value."""
    return partial.groupBy(order).agg(
        *[F.first(c).alias(c) for c in cols],
        (F.sum("_score") / F.lit(trees)).alias("anomaly_score"),
        F.array(*[(F.sum(F.col("_credit")[j]) / F.lit(trees)) for j in range(len(cols))]).alias("attribution"),
    )


def anomaly_scores(
    rows: DataFrame,
    cols: Sequence[str] = MEASURES,
    order: str = "window_start",
    keys: Sequence[str] = (),
    trees: int = DEFAULT_TREES,
    sample: int = DEFAULT_SAMPLE,
    decay: int = DEFAULT_DECAY,
    shingle_size: int = DEFAULT_SHINGLE,
    warmup: int = DEFAULT_WARMUP,
    seed: int = 7,
    tree_groups: int | None = None,
) -> DataFrame:
    """Add ``anomaly_score`` and ``attribution`` (one share per column of `cols`) to every row.

    Scores are zero for the first `warmup` rows of a series and for rows without a full shingle.
    The attributions of a row add up to its score.
    """
    keys = list(keys)
    series_key = F.xxhash64(*[F.col(k).cast("string") for k in keys]) if keys else F.lit(0).cast("bigint")
    shingled = shingle(rows, cols, shingle_size, order, keys)
    indexed = shingled.select(
        *keys,
        order,
        *[c for c in rows.columns if c not in keys and c != order],
        series_key.alias("_series"),
        "_idx",
        "shingle",
    )
    if tree_groups is None:
        tree_groups = rows.sparkSession.sparkContext.defaultParallelism
    group_count = max(1, min(tree_groups, trees))
    per_group = [list(range(g, trees, group_count)) for g in range(group_count)]
    spread = indexed.select("*", F.explode(F.sequence(F.lit(0), F.lit(group_count - 1))).alias("_group"))
    n_measures = len(cols)
    carried = [c for c in rows.columns if c not in keys]
    carried_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keys, *carried).schema.fields)
    out_schema = f"{carried_schema}, _group int, _score double, _credit array<double>"

    def score_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_idx")
        group = int(pdf["_group"].iloc[0])
        series_seed = int(pdf["_series"].iloc[0]) & 0x7FFFFFFF
        points = [None if s is None else list(s) for s in pdf["shingle"]]
        scores, credit = _score_series(
            points, per_group[group], n_measures, sample, float(decay), warmup, seed, series_seed
        )
        out = pdf[[*keys, *carried]].copy()
        out["_group"] = group
        out["_score"] = scores
        out["_credit"] = list(credit)
        return out

    # One task per tree group: each group gets a label that Spark's hash partitioning sends to its
    # own partition, and the explicit partition count keeps adaptive execution from merging these
    # small but compute-heavy groups into one task.
    slots = partition_labels(rows.sparkSession, group_count)
    slot = F.element_at(F.array(*[F.lit(v).cast("bigint") for v in slots]), F.col("_group") + 1)
    placed = spread.withColumn("_slot", slot).repartition(group_count, "_slot")
    scored = placed.groupBy(*keys, "_series", "_group", "_slot").applyInPandas(score_group, out_schema)
    # Every group returns every row with the measures carried through, so the mean over trees is a
    # plain aggregation and the input need not be joined back (or computed twice).
    others = [c for c in carried if c != order]
    return scored.groupBy(*keys, order).agg(
        *[F.first(c).alias(c) for c in others],
        (F.sum("_score") / F.lit(trees)).alias("anomaly_score"),
        F.array(*[(F.sum(F.col("_credit")[j]) / F.lit(trees)) for j in range(n_measures)]).alias("attribution"),
    ).select(*keys, *carried, "anomaly_score", "attribution")


def partition_labels(spark, partitions: int) -> list[int]:
    """For each partition j, the smallest integer label that hash partitioning into `partitions`
    sends to j (a lookup of `partitions` numbers computed by Spark itself)."""
    candidates = spark.range(0, 64 * partitions).select(
        "id", F.pmod(F.hash("id"), F.lit(partitions)).alias("p")
    )
    found = {r["p"]: r["label"] for r in candidates.groupBy("p").agg(F.min("id").alias("label")).collect()}
    return [int(found[j]) for j in range(partitions)]


def explanation(attribution_col: str = "attribution", cols: Sequence[str] = MEASURES) -> F.Column:
    """A JSON object of each column's share of the score."""
    pairs = []
    for j, name in enumerate(cols):
        pairs += [F.lit(name), F.col(attribution_col)[j]]
    return F.to_json(F.create_map(*pairs))


def rank_anomalies(scored: DataFrame, unit: str = "second", time_col: str = "window_start", resolution: str = RESOLUTION) -> DataFrame:
    """Order scored rows by time truncated to `unit`, then by falling score; keep every row.

    Adds ``resolution`` and a 0-based ``position`` in that order.
    """
    from eventlake.operators.streams import ordered_positions

    keyed = scored.withColumn("_bucket", F.date_trunc(unit, F.col(time_col))).withColumn(
        "_neg_score", -F.col("anomaly_score")
    )
    ranked = ordered_positions(keyed, ["_bucket", "_neg_score", time_col])
    return ranked.withColumn("resolution", F.lit(resolution)).drop("_bucket", "_neg_score")
