"""The forest: warm-up, a planted spike, attribution, flat input and independence of grouping."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from eventlake.operators import anomaly as A

SCHEMA = "window_start timestamp, trip_count bigint, passenger_count bigint, total_amount double"


def series(n=720, spike=None):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(n):
        count = int(round(10 + 5 * math.sin(2 * math.pi * i / 24) + rng.normal(0, 0.3)))
        amount = round(count * 15.0 + rng.normal(0, 1), 2)
        if i == spike:
            amount *= 20
        rows.append((dt.datetime(2026, 1, 1) + dt.timedelta(seconds=2 * i), count, 2 * count, float(amount)))
    return rows


def test_spike_ranks_first_and_is_credited_to_fares(spark):
    scored = A.anomaly_scores(spark.createDataFrame(series(spike=500), SCHEMA)).orderBy("window_start").toPandas()
    assert (scored.anomaly_score[:60] == 0).all()
    top = int(scored.anomaly_score.idxmax())
    assert 500 <= top <= 523
    shares = scored.attribution[top]
    assert shares[2] == max(shares)
    assert np.allclose([sum(a) for a in scored.attribution], scored.anomaly_score)


def test_flat_series_is_finite(spark):
    rows = [(dt.datetime(2026, 1, 1) + dt.timedelta(seconds=2 * i), 3, 3, 30.0) for i in range(400)]
    scores = A.anomaly_scores(spark.createDataFrame(rows, SCHEMA)).toPandas().anomaly_score
    assert np.isfinite(scores).all()


def test_scores_do_not_depend_on_tree_grouping(spark):
    df = spark.createDataFrame(series(n=200), SCHEMA)
    a = A.anomaly_scores(df, trees=12, tree_groups=3).orderBy("window_start").toPandas().anomaly_score
    b = A.anomaly_scores(df, trees=12, tree_groups=5).orderBy("window_start").toPandas().anomaly_score
    assert np.allclose(a, b)


def test_shingle_skips_nothing_and_starts_null(spark):
    df = spark.createDataFrame(series(n=30), SCHEMA)
    rows = A.shingle(df, A.MEASURES, 24).orderBy("window_start").collect()
    assert all(r.shingle is None for r in rows[:23])
    assert len(rows[23].shingle) == 72
    assert rows[24].shingle[:3] == [float(rows[1].trip_count), float(rows[1].passenger_count), rows[1].total_amount]


def test_scorer_survives_pickling():
    import pickle

    rows = series(n=150)
    measures = [(r[1], r[2], r[3]) for r in rows]
    whole = A.ForestScorer(list(range(6)), 3, 24, 32, 1e5, 30, 7, 0)
    expected = [whole.push(m)[0] for m in measures]
    resumed = A.ForestScorer(list(range(6)), 3, 24, 32, 1e5, 30, 7, 0)
    got = []
    for start in range(0, len(measures), 40):
        resumed = pickle.loads(pickle.dumps(resumed))
        got += [resumed.push(m)[0] for m in measures[start:start + 40]]
    assert np.allclose(got, expected)


def test_shingle_matches_a_window_over_the_series(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = series(n=120)
    rows[7] = (rows[7][0], rows[7][1], None, None)
    df = spark.createDataFrame(rows, SCHEMA)
    frame = Window.orderBy("window_start").rowsBetween(-23, 0)
    points = F.collect_list(F.array(*[F.col(c).cast("double") for c in A.MEASURES])).over(frame)
    expected = df.withColumn("shingle", F.when(F.count(F.lit(1)).over(frame) == 24, F.flatten(points)))
    want = {r.window_start: r.shingle for r in expected.collect()}
    got = {r.window_start: r.shingle for r in A.shingle(df, A.MEASURES, 24).collect()}
    assert got == want
