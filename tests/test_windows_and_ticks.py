"""Window edges, tick parsing and trip statistics against row-by-row computations."""

from __future__ import annotations

import collections
import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

import brute_force as B
from eventlake.operators import trips as TR
from eventlake.operators import windows as W

T0 = dt.datetime(2026, 1, 5, 14, 0, 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trip_statistics_matches_brute_force(spark, data_root, folder):
    path = f"{data_root}/{folder}/trip_records.parquet"
    cleaned = TR.clean_trips(spark.read.parquet(path), keep=["arrival_ts"])
    got = {r.window_start: (r.trip_count, r.passenger_count, r.total_amount) for r in W.trip_statistics(cleaned).collect()}
    groups = collections.defaultdict(lambda: [0, None, None])
    for row in pq.read_table(path).to_pylist():
        if not B.sql_counted(row["data"]):
            continue
        values = B.convert(row["data"])
        ts = row["arrival_ts"].replace(tzinfo=None)
        start = ts - dt.timedelta(seconds=ts.second % 2, microseconds=ts.microsecond)
        g = groups[start]
        g[0] += 1
        if values["passenger_count"] is not None:
            g[1] = (g[1] or 0) + values["passenger_count"]
        if values["total_amount"] is not None:
            g[2] = (g[2] or Decimal(0)) + Decimal(str(values["total_amount"]))
    want = {k: (v[0], v[1], None if v[2] is None else float(v[2])) for k, v in groups.items()}
    assert got == want
