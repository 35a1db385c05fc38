"""Approximate statistics stay within their stated error bounds."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from eventlake.operators import approx
from eventlake.plans import lake_reports, trip_reports


def test_heavy_hitters_on_skewed_keys(spark):
    # One key holds a third of the rows, a few hold a few percent, the rest are rare.
    rows = [("hot",)] * 3000 + [(f"warm{i}",) for i in range(5) for _ in range(150)] + [(f"k{i}",) for i in range(5250)]
    df = spark.createDataFrame(rows, "partition_key string").repartition(7)
    n = len(rows)
    exact = collections.Counter(r[0] for r in rows)
    got = {r.partition_key: r.records_estimate for r in approx.heavy_hitters(df, "partition_key", 0.01, 0.005).collect()}
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in got
        if count < 0.005 * n:
            assert key not in got
    for key, estimate in got.items():
        assert abs(estimate - exact[key]) <= 0.005 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hot_keys_on_table(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    records = spark.read.parquet(f"{tables}/trip_records.parquet")
    n = records.count()
    exact = {r.partition_key: r["count"] for r in records.groupBy("partition_key").count().collect()}
    got = {r.partition_key: r.records_estimate for r in trip_reports.approx_hot_keys(spark, tables).collect()}
    for key, count in exact.items():
        assert (key in got) or count < 0.01 * n
        assert (key not in got) or count >= 0.005 * n
    for key, estimate in got.items():
        assert abs(estimate - exact[key]) <= 0.005 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_trips_error(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    estimate = {r.window_start: r.distinct_trips for r in trip_reports.approx_distinct_trips(spark, tables).collect()}
    from eventlake.operators.streams import integral_trip_id

    ids = integral_trip_id(spark.read.parquet(f"{tables}/trip_records.parquet"), "arrival_ts")
    exact = {
        r.ws: r.n
        for r in ids.groupBy(F.window("arrival_ts", "1 minute").start.alias("ws")).agg(F.count_distinct("trip_id").alias("n")).collect()
    }
    assert set(estimate) == set(exact)
    errors = []
    for window, count in exact.items():
        assert abs(estimate[window] - count) <= max(2, 0.1 * count)
        errors.append(abs(estimate[window] - count) / count)
    assert sum(errors) / len(errors) <= 0.03


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fare_quantiles_rank_error(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    landed = spark.read.parquet(f"{tables}/landed_trips.parquet").where("total_amount is not null")
    amounts = collections.defaultdict(list)
    for r in landed.select("year", "month", "day", "hour", "total_amount").collect():
        amounts[(r.year, r.month, r.day, r.hour)].append(r.total_amount)
    for r in lake_reports.approx_fare_quantiles(spark, tables).collect():
        values = amounts[(r.year, r.month, r.day, r.hour)]
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            assert sum(x < v for x in values) <= q * n + 0.01 * n
            assert sum(x <= v for x in values) >= q * n - 0.01 * n
